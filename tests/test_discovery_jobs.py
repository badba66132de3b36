"""Jobs that take their columns from the data. All files and payloads are made up for the tests."""

from questframe.jobs.csv_inference import stack_typed_folders
from questframe.payloads.attendance import raid_attendance
from tests.helpers import create_raw_df, response, collect_tuples
from tests.payload_samples import player, make_fights_payload


def test_infers_column_types_per_folder(spark, tmp_path):
    (tmp_path / "in/a/old").mkdir(parents=True)
    (tmp_path / "in/a/_1.csv").write_text(
        ",n,x,X,flag,n\n0,+1,20.0, 1,TRUE,9\n1,1,2e1,b,true\n2,3,4,5,6,7,8\n"
    )
    (tmp_path / "in/a/2.csv").write_text("x,void,n\n-0.0,NaN,null\n0,,\n")
    (tmp_path / "in/a/old/3.csv").write_text("n\n9223372036854775808\n")
    assert collect_tuples(
        stack_typed_folders(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    ) == [
        ("a", "Unnamed: 0", "bigint", 4, 2, 2),
        ("a", "X", "string", 4, 2, 2),
        ("a", "flag", "boolean", 4, 2, 1),
        ("a", "n", "bigint", 4, 2, 1),
        ("a", "void", "double", 4, 0, 0),
        ("a", "x", "double", 4, 4, 2),
        ("a/old", "n", "double", 1, 1, 1),
    ]
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out/a/quarantine.parquet")
    ) == [("_1.csv", [*"2345678"])]


def test_attendance_counts_distinct_boss_fights_in_latest_report_version(spark):
    def make_attendee(*fight_ids, **overrides):
        return player(
            1, fights=[{"id": fight_id} for fight_id in fight_ids], **overrides
        )

    fights = [
        {"id": 1, "boss": 5},
        {"id": 1, "boss": 5},
        {"id": 2, "boss": 0},
        {"id": 3, "boss": 6},
        {"boss": 7},
    ]
    raiders = [
        make_attendee(1, 2),
        make_attendee(1, name="Aa"),
        make_attendee(3, guid=51, server=None),
        player(2, guid=52),
    ]
    records = [
        response(
            1,
            [{"id": "r"}, {"id": "unfetched"}],
            endpoint="reports",
            guild="Old  MOTHS",
            guild_server="Fen",
        ),
        response(
            2,
            [{"id": "r"}, {"id": "s"}],
            endpoint="reports",
            guild="old moths",
            guild_server="fen",
        ),
        response(
            3,
            make_fights_payload(fights, raiders),
            hour=2,
            endpoint="fights",
            report_id="r",
        ),
        response(
            4,
            make_fights_payload(fights, [make_attendee(1, 3)]),
            hour=1,
            endpoint="fights",
            report_id="r",
        ),
        response(
            5,
            make_fights_payload([], [make_attendee()]),
            endpoint="fights",
            report_id="s",
        ),
    ]
    assert collect_tuples(
        raid_attendance(create_raw_df(spark, "raid_responses", records * 2))
    ) == [
        ("old moths", "fen", 50, "Aa", 2, 1, 2, 2, 0.5),
        ("old moths", "fen", 52, "Ana", 1, 0, 2, 2, 0.0),
    ]
