"""Tests for bucket splitting in upsert tables and for the raid actor archive built on them."""

import json

import pytest
from pyspark.sql.functions import lit

from questframe.jobs.actor_archive import ActorArchive
from questframe.sources.keyed_folder import (
    CSV,
    HashBuckets,
    UpsertTable,
    load_hash_buckets,
)
from tests.helpers import create_raw_df, response, collect_tuples


def reports(spark, start, stop, version=1):
    return spark.range(start, stop).withColumns(
        {"version": lit(version), "text": lit("x" * 90)}
    )


def create_bucketed_table(spark, path):
    buckets = load_hash_buckets(spark, str(path), "id", 1, bucket_bytes=20_000)
    return UpsertTable(
        spark, str(path), reports(spark, 0, 0).schema, ["id"], buckets, CSV
    )


def file_sizes(path):
    return {file: file.stat().st_size for file in path.glob("bucket_of_*/*.csv")}


@pytest.mark.parametrize(
    ("initial", "splits", "more_splits"), [(1, 0, 1), (3, 1, 2), (3, 2, 40), (8, 7, 9)]
)
def test_only_keys_in_split_buckets_are_reassigned(spark, initial, splits, more_splits):
    buckets = HashBuckets("id", initial, 1)
    bucket_pairs = collect_tuples(
        spark.range(5000)
        .select(buckets.partition(splits), buckets.partition(more_splits))
        .distinct()
    )
    assert {new_bucket for _, new_bucket in bucket_pairs} == set(
        range(initial + more_splits)
    )
    assert {
        bucket for pair in bucket_pairs if pair[0] != pair[1] for bucket in pair
    } == buckets.divided(splits, more_splits)


def test_single_key_upsert_rewrites_bounded_bytes_after_100x_growth(spark, tmp_path):
    for start, stop in ((0, 60), (60, 700), (700, 6000)):
        create_bucketed_table(spark, tmp_path).upsert(reports(spark, start, stop))
    table = create_bucketed_table(spark, tmp_path)
    sizes_before = file_sizes(tmp_path)
    table.upsert(reports(spark, 7, 8, version=2))
    rewritten_bytes = sum(
        size for file, size in file_sizes(tmp_path).items() if file not in sizes_before
    )
    assert (
        0
        < rewritten_bytes
        <= max(sizes_before.values())
        < 50_000
        < sum(sizes_before.values()) / 10
    )
    assert collect_tuples(table.read().drop("text")) == [
        (key, 1 + (key == 7)) for key in range(6000)
    ]
    assert collect_tuples(table.lookup(id=7).drop("text")) == [(7, 2)]


def test_interrupted_split_is_readable_and_completed_by_next_upsert(
    spark, tmp_path, monkeypatch
):
    table = create_bucketed_table(spark, tmp_path)

    def truncate_bucket_and_fail(self, state, may_empty):
        reports(spark, 0, 0).write.mode("overwrite").csv(f"{tmp_path}/bucket_of_1=0")
        raise OSError("a failure made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(UpsertTable, "_apply_journal", truncate_bucket_and_fail)
        table.upsert(reports(spark, 0, 500))
    assert table.read().count() == 500 and table.lookup(id=3).count() == 1
    table.upsert(reports(spark, 499, 501))
    assert collect_tuples(table.read()) == collect_tuples(reports(spark, 0, 501))


def test_archive_keeps_latest_fields_regardless_of_batch_order(spark, tmp_path):
    def make_fights_response(response_id, report_id, friendlies, enemies=()):
        body = {"friendlies": friendlies, "enemies": enemies}
        return response(
            response_id, body, hour=response_id, endpoint="fights", report_id=report_id
        )

    edge_case_actor = {
        "Name": ' a,"b"\r\nc\rd\\',
        "pos": 2**62 + 1,
        "": True,
        "_deleted": 2.5,
        "x.`y`": [None],
        "name": "NA",
    }
    duplicate_key_json = '{"friendlies": [], "enemies": [{"id": 1, "id": 2}]}'
    batches = [
        [
            make_fights_response(1, "r", [{"name": "old"}], [{"id": 1}]),
            make_fights_response(2, "R", [{"name": "gone"}]),
        ],
        [
            make_fights_response(
                3, "r", [7, edge_case_actor, {"fights": [1], "icon": "", "type": None}]
            ),
            make_fights_response(4, "R", []),
        ]
        * 2,
        [
            make_fights_response(5, "r", [], None),
            make_fights_response(6, None, []),
            response(7, duplicate_key_json, endpoint="fights", report_id=""),
        ],
    ]
    serialised = {
        name: value if isinstance(value, str) else json.dumps(value)
        for name, value in edge_case_actor.items()
    }
    expected = [
        ("", "enemies", 0, "id", 7, "2"),
        *sorted(
            ("r", "players", 1, name, 3, serialised[name]) for name in edge_case_actor
        ),
    ]
    for name, batch_order in (("forwards", [0, 1, 2]), ("backwards", [2, 1, 0, 2])):
        for batch_index in batch_order:
            archive = ActorArchive(spark, f"{tmp_path}/{name}", bucket_bytes=400)
            archive.add(create_raw_df(spark, "raid_responses", batches[batch_index]))
        assert collect_tuples(archive.member_values()) == expected
        assert collect_tuples(archive.read("players", "r").select("pos")) == [
            (1,),
            (2,),
        ]
        assert collect_tuples(
            archive.quarantined().select("response_id", "status")
        ) == [(5, "incomplete"), (6, "incomplete")]
