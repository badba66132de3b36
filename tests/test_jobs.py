import csv
import io
import json

import pytest
from questframe.jobs import raid_extract
from questframe.jobs.achievement_matrix import build_achievement_matrix
from questframe.jobs.platform_extract import extract_platform
from questframe.jobs.profile_enrichment import enrich_profiles
from questframe.jobs.quarantine import CLASSIFIERS, quarantine_responses
from questframe.sources.tables import read_table
from tests.helpers import create_raw_df, response, collect_tuples
from tests.payload_samples import events, fight, player, make_fights_payload


def store(spark, path, table, records):
    create_raw_df(spark, table, records).write.parquet(str(path))
    return str(path)


def test_raid_extract_upserts_reports_and_preserves_others(spark, tmp_path):
    def run_extract(name, *records):
        return collect_tuples(
            raid_extract.extract_raid_logs(
                spark,
                store(spark, tmp_path / name, "raid_responses", records * 2),
                output_dir,
            )
        )

    def open_table(name):
        return raid_extract.open_dataset_table(spark, output_dir, name)

    output_dir = str(tmp_path / "out")
    special_chars_name = 'The "Keeper",\nof Keys'
    event_with_unknown_fields = {
        "amount": 7,
        "overheal": 12,
        "target": {"name": special_chars_name},
    }
    first_summary = run_extract(
        "first",
        response(
            1, [{"id": "r", "start": 0}, {"id": "R"}, {"id": None}], endpoint="reports"
        ),
        response(
            2,
            make_fights_payload(
                [fight(0, 61_000, name=special_chars_name)] * 2, [player(1), None]
            ),
            endpoint="fights",
            report_id="r",
        ),
        response(
            3,
            make_fights_payload([fight(0, 1)]),
            endpoint="fights",
            report_id="unlisted",
        ),
        response(4, {"fights": []}, hour=9, endpoint="fights", report_id="r"),
        response(
            5,
            events((1, 1, 5), (2, 1, 6)),
            endpoint="events",
            report_id="R",
            event_kind="healing",
        ),
        response(
            6,
            {"events": [event_with_unknown_fields]},
            endpoint="events",
            report_id="R",
            event_kind="casts",
        ),
    )
    assert first_summary == [
        ("R", "events_casts", 1),
        ("R", "events_healing", 2),
        ("r", "enemies", 0),
        ("r", "fights", 2),
        ("r", "players", 2),
    ]
    assert collect_tuples(
        spark.read.parquet(f"{output_dir}/quarantine").select("response_id")
    ) == [(4,)]
    raw_events = [
        text and json.loads(text)
        for (text,) in collect_tuples(open_table("events").read().select("as_received"))
    ]
    assert raw_events == [None, None, event_with_unknown_fields]

    second_summary = run_extract(
        "second",
        response(7, [{"id": "R"}], endpoint="reports"),
        response(8, events(), endpoint="events", report_id="R", event_kind="healing"),
    )
    assert second_summary == [("R", "events_healing", 0)]
    assert collect_tuples(
        open_table("events").lookup(report_id="R").select("event_kind", "amount")
    ) == [("casts", 7)]
    assert collect_tuples(
        raid_extract.open_reports_table(spark, output_dir).read().select("report_id")
    ) == [(None,), ("R",), ("r",)]
    retained_fights = open_table("fights").lookup(report_id="r")
    assert (
        collect_tuples(retained_fights.select("name", "time_to_kill"))
        == [(special_chars_name, "00H:01M:01S")] * 2
    )


def test_platform_extract_summary_counts_written_rows(spark, tmp_path):
    records = [
        response(
            1,
            {"playerstats": {"achievements": [{"unlocktime": 0}, None]}},
            endpoint="achievements",
        ),
        response(2, {"playerstats": {"error": "private"}}, endpoint="achievements"),
        response(3, {}, endpoint="news"),
        response(4, None, None, endpoint="news"),
        response(5, {"a": 1}, endpoint="News"),
    ]
    responses_path = store(spark, tmp_path / "in", "platform_responses", records * 2)
    for _ in range(2):
        summary = extract_platform(spark, responses_path, str(tmp_path / "out"))
        assert collect_tuples(summary) == [
            ("News", 1, 0, 0),
            ("achievements", 2, 1, 2),
            ("news", 2, 1, 0),
        ]
    quarantined = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert collect_tuples(quarantined.select("response_id", "status")) == [
        (2, "private"),
        (4, "no_response"),
    ]
    assert (
        dict(spark.read.parquet(f"{tmp_path}/out/achievements").dtypes)["unlocked_at"]
        == "timestamp"
    )


def test_every_response_is_stored_once_as_accepted_or_rejected(
    spark, tiny_tables, tmp_path
):
    quarantine_responses(spark, tiny_tables, str(tmp_path))
    for source in CLASSIFIERS:
        input_df = read_table(spark, tiny_tables, source).distinct()
        output_df = spark.read.parquet(f"{tmp_path}/{source}")
        assert collect_tuples(output_df.select(*input_df.columns)) == collect_tuples(
            input_df
        )
        assert output_df.filter("(status = 'ok') != (outcome = 'accepted')").isEmpty()


def test_achievement_matrix_has_one_column_per_id(spark, tmp_path):
    body = {
        "total_quantity": 1,
        "total_points": 5,
        "achievements": [{"id": 12}, {"id": 3}],
    }
    responses_path = store(
        spark,
        tmp_path / "in",
        "achievement_responses",
        [response(1, body, realm="r", player="p")],
    )
    build_achievement_matrix(spark, responses_path, str(tmp_path / "out"))
    assert spark.read.parquet(f"{tmp_path}/out/matrix").columns[-2:] == ["3", "12"]
