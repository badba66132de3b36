import csv
import io
import random

import pytest
from pyspark.sql.functions import col

from questframe.scratch import unique_name
from questframe.session import session_settings
from questframe.sources import catalog
from questframe.sources.keyed_folder import CSV, PARQUET, UpsertTable, load_hash_buckets
from questframe.sources.tables import read_raw_table
from tests.helpers import NAN, create_df_from_columns, get_physical_plan, collect_tuples

EDGE_CASE_STRINGS = [
    "",
    " ",
    " a ",
    "a,b",
    "a\nb",
    "a\r\nb",
    '"',
    'a"b',
    "\\",
    "a\\",
    '\\"',
    "#x",
    "é😀",
    "1.0",
    "NA",
    None,
]


def test_raw_responses_round_trip_through_json_lines(spark, tiny_tables, tmp_path):
    responses = read_raw_table(
        spark, f"{tiny_tables}/platform_responses.parquet", "platform_responses"
    )
    responses.write.json(f"{tmp_path}/landed.jsonl")
    assert collect_tuples(
        read_raw_table(spark, f"{tmp_path}/landed.jsonl", "platform_responses")
    ) == collect_tuples(responses)


def test_publish_overwrites_table_and_append_adds_rows(spark, tmp_path):
    table_name = unique_name("scores")
    path = str(tmp_path / "scores")
    catalog.publish_table(create_df_from_columns(spark, old=[1]), table_name, path)
    catalog.publish_table(
        create_df_from_columns(spark, key=[1, 2, None], value=[0.5, 1.5, 2.5]),
        table_name,
        path,
    )
    assert catalog.append_rows(
        create_df_from_columns(spark, value=[NAN, None], key=[8, 9]), table_name
    ) == (2, 3)
    assert collect_tuples(
        catalog.read_range(spark, table_name, "key", 2, 8, ["key"])
    ) == [(2,), (8,)]
    assert collect_tuples(catalog.read_range(spark, table_name, "key", 3, 4)) == []
    with pytest.raises(ValueError, match="Cannot append"):
        catalog.append_rows(create_df_from_columns(spark, key=[1]), table_name)


@pytest.mark.parametrize("partition_by", [[], ["shelf"]])
@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_clear_range_keeps_other_rows_and_truncate_keeps_table(
    spark, tmp_path, partition_by, mode
):
    table_name = unique_name("stock")
    df = create_df_from_columns(
        spark,
        key=[1, 2, 3, 4, 5, None, 9],
        shelf=["a", "a", "it's", None, None, "a", "z"],
    )
    with session_settings(spark, {"spark.sql.sources.partitionOverwriteMode": mode}):
        catalog.publish_table(df, table_name, str(tmp_path / "stock"), partition_by)
        catalog.clear_range(spark, table_name, "key", 2, 4)
        catalog.clear_range(spark, table_name, "key", 100, 200)
        assert collect_tuples(spark.table(table_name)) == [
            (None, "a"),
            (1, "a"),
            (5, None),
            (9, "z"),
        ]
        catalog.truncate_table(spark, table_name)
        assert (spark.table(table_name).columns, spark.table(table_name).count()) == (
            ["key", "shelf"],
            0,
        )
        catalog.append_rows(df, table_name)
        assert collect_tuples(spark.table(table_name)) == collect_tuples(df)


def test_clear_range_rejects_static_overwrite_table_without_data_loss(spark, tmp_path):
    table_name = unique_name("stock")
    df = create_df_from_columns(spark, key=[1, 2, 3], shelf=["a", "a", "b"])
    df.write.partitionBy("shelf").saveAsTable(
        table_name, path=str(tmp_path / "stock"), partitionOverwriteMode="static"
    )
    with pytest.raises(ValueError, match="replace it whole"):
        catalog.clear_range(spark, table_name, "key", 1, 1)
    assert collect_tuples(spark.table(table_name)) == collect_tuples(df)


def create_upsert_table(spark, tmp_path, file_format=PARQUET, buckets=3):
    schema = create_df_from_columns(spark, key=["a"], version=[1], value=[1]).schema
    path = str(tmp_path / "table")
    return UpsertTable(
        spark,
        path,
        schema,
        ["key"],
        load_hash_buckets(spark, path, "key", buckets),
        file_format,
    )


@pytest.mark.parametrize("file_format", [PARQUET, CSV], ids=["parquet", "csv"])
def test_upsert_replaces_all_rows_for_key_unless_existing_rows_are_newer(
    spark, tmp_path, file_format
):
    table = create_upsert_table(spark, tmp_path, file_format)
    assert collect_tuples(table.read()) == []
    table.upsert(
        create_df_from_columns(
            spark, key=["a", "a", "A", "c"], version=[5, 5, 5, 5], value=[1, 2, 3, 4]
        ),
        ["version"],
    )
    reopened = create_upsert_table(spark, tmp_path, file_format, buckets=50)
    for _ in range(2):
        reopened.upsert(
            create_df_from_columns(
                spark, key=["a", "c", "d"], version=[6, 4, 1], value=[7, 8, 9]
            ),
            ["version"],
        )
    assert collect_tuples(reopened.read()) == [
        ("A", 5, 3),
        ("a", 6, 7),
        ("c", 5, 4),
        ("d", 1, 9),
    ]
    assert collect_tuples(reopened.lookup(key="A")) == [("A", 5, 3)]
    assert "PartitionFilters: [isnotnull(bucket_of_3" in get_physical_plan(
        reopened.lookup(key="A")
    )


def test_upsert_can_delete_all_rows_in_partition(spark, tmp_path):
    table = create_upsert_table(spark, tmp_path)
    table.upsert(create_df_from_columns(spark, key=["a"], version=[1], value=[1]))
    table.upsert(
        create_df_from_columns(spark, key=["a"], version=[1], value=[-1]),
        deletion=col("value") < 0,
    )
    assert collect_tuples(table.read()) == []


def test_upsert_recovers_from_interrupted_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    table = create_upsert_table(spark, tmp_path, buckets=1)
    table.upsert(
        create_df_from_columns(
            spark, key=["kept", "changed"], version=[1, 1], value=[1, 1]
        )
    )

    def truncate_partition_and_fail(self, df):
        self.read().limit(0).write.mode("overwrite").parquet(
            f"{self.path}/bucket_of_1=0"
        )
        raise OSError("a failure made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(UpsertTable, "_overwrite_partitions", truncate_partition_and_fail)
        table.upsert(
            create_df_from_columns(spark, key=["changed"], version=[2], value=[2])
        )
    table.upsert(create_df_from_columns(spark, key=["new"], version=[1], value=[3]))
    assert collect_tuples(table.read()) == [
        ("changed", 2, 2),
        ("kept", 1, 1),
        ("new", 1, 3),
    ]
