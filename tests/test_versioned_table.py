"""All failures here are made up for the tests."""

import shutil

import pytest
from pyspark.sql.functions import col, raise_error, sha2, when

from questframe.scratch import unique_name
from questframe.sources.versioned_table import VersionedTable
from tests.helpers import create_df_from_columns, collect_tuples


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable(
        spark, unique_name("scores"), str(tmp_path / "my scores")
    )
    versioned_table.publish(create_df_from_columns(spark, id=[1], name=["old"]))
    return versioned_table


def create_failing_df(spark):
    name_col = when(col("id") == 99, raise_error("made up")).otherwise("partial")
    return spark.range(100, numPartitions=4).withColumn("name", name_col)


def test_failed_writes_preserve_existing_rows_and_allow_batch_retry(spark, table):
    for write_fn in (table.publish, lambda df: table.append(df, "first")):
        with pytest.raises(Exception, match="made up"):
            write_fn(create_failing_df(spark))
        assert collect_tuples(spark.table(table.name)) == [(1, "old")]
    assert table.append(
        create_df_from_columns(spark, name=["new", None], id=[2, 3]), "first"
    ) == (2, 3)
    assert collect_tuples(spark.table(table.name)) == [
        (1, "old"),
        (2, "new"),
        (3, None),
    ]
    assert len(table.superseded_folders()) == 2


def test_append_is_idempotent_by_batch_name_across_sessions_and_allows_duplicate_rows(
    spark, table
):
    df = create_df_from_columns(spark, id=[2], name=["new"])
    table.append(df, "first")
    reopened_table = VersionedTable(
        spark.newSession(), unique_name("scores"), table.path
    )
    assert reopened_table.append(create_failing_df(spark), "first") == (0, 0)
    reopened_table.append(df, "second")
    assert collect_tuples(reopened_table.read()) == [(1, "old"), (2, "new"), (2, "new")]
    with pytest.raises(ValueError, match="Cannot append"):
        reopened_table.append(
            create_df_from_columns(spark, id=["text"], name=["new"]), "third"
        )


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(spark, table):
    snapshot_df = spark.table(table.name)
    table.publish(table.read().select((col("id") + 1).alias("next")))
    assert (collect_tuples(snapshot_df), collect_tuples(spark.table(table.name))) == (
        [(1, "old")],
        [(2,)],
    )


def test_retry_completes_write_that_failed_after_commit(spark, table, monkeypatch):
    df = create_df_from_columns(spark, id=[2], name=["new"])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "_point_view", lambda *_: 1 / 0)
        table.append(df, "first")
    assert collect_tuples(spark.table(table.name)) == [(1, "old")]
    table.append(df, "first")
    assert collect_tuples(spark.table(table.name)) == [(1, "old"), (2, "new")]


def test_second_concurrent_writer_fails_on_commit_conflict(spark, table, monkeypatch):
    base_version = table.version()
    table.append(create_df_from_columns(spark, id=[2], name=["winner"]), "first")
    with monkeypatch.context() as patch, pytest.raises(FileExistsError):
        patch.setattr(VersionedTable, "version", lambda _: base_version)
        table.append(create_df_from_columns(spark, id=[3], name=["loser"]), "second")
    assert collect_tuples(table.read()) == [(1, "old"), (2, "winner")]


def test_clear_range_rewrites_only_affected_folders(spark, table):
    (unaffected_folder,) = table.version().folders
    table.append(
        create_df_from_columns(spark, id=[2, 3, 3, 4, None], name=list("bcdef")),
        "first",
    )
    assert table.clear_range("id", 2, 3) == 3
    assert collect_tuples(spark.table(table.name)) == [
        (None, "f"),
        (1, "old"),
        (4, "e"),
    ]
    version_after_clear = table.version()
    assert unaffected_folder in version_after_clear.folders
    assert (table.clear_range("id", 50, 60), table.version()) == (
        0,
        version_after_clear,
    )
    table.clear()
    assert table.append(create_failing_df(spark), "first") == (0, 0)
    assert (spark.table(table.name).columns, spark.table(table.name).count()) == (
        ["id", "name"],
        0,
    )


def test_compaction_merges_small_folders_and_skips_large_ones(spark, table):
    table.append(
        spark.range(10, 5000).withColumn("name", sha2(col("id").cast("string"), 256)),
        "large",
    )
    large_folder = table.version().folders[-1]
    table.append(create_df_from_columns(spark, id=[1], name=["old"]), "copy")
    expected_rows = collect_tuples(table.read())
    assert (table.compact(small_bytes=50_000), table.compact(small_bytes=50_000)) == (
        2,
        0,
    )
    assert table.version().folders[:-1] == [large_folder]
    assert (collect_tuples(spark.table(table.name)), table.version().batches) == (
        expected_rows,
        ["large", "copy"],
    )


def test_restore_rolls_back_bad_batch_and_allows_reload(spark, table):
    table.append(create_df_from_columns(spark, id=[2], name=["wrong"]), "first")
    table.restore(1)
    assert collect_tuples(spark.table(table.name)) == [(1, "old")]
    table.append(create_df_from_columns(spark, id=[2], name=["right"]), "first")
    assert collect_tuples(spark.table(table.name)) == [(1, "old"), (2, "right")]
    assert collect_tuples(table.read_version(2)) == [(1, "old"), (2, "wrong")]

    (superseded_folder,) = table.superseded_folders()
    shutil.rmtree(superseded_folder)
    for version_number, expected_error in (
        (2, "no longer exist"),
        (9, "has no version"),
    ):
        with pytest.raises(FileNotFoundError, match=expected_error):
            table.restore(version_number)
    assert table.version().number == 4


def test_replace_range_is_atomic_and_idempotent(spark, table):
    table.append(
        create_df_from_columns(spark, id=[2, 3, 3, 4, None], name=list("bcdef")),
        "first",
    )
    replacement_df = create_df_from_columns(spark, name=["x", "y"], id=[2, 2])
    assert (
        table.replace_range(replacement_df, "id", 2, 3),
        table.version().number,
    ) == ((3, 2), 3)
    assert table.replace_range(replacement_df, "id", 2, 3) == (2, 2)
    assert table.replace_range(replacement_df.limit(0), "id", 4, 4) == (1, 0)
    assert table.replace_range(
        create_df_from_columns(spark, id=[7], name=["z"]), "id", 5, 9
    ) == (0, 1)
    assert collect_tuples(spark.table(table.name)) == [
        (None, "f"),
        (1, "old"),
        (2, "x"),
        (2, "y"),
        (7, "z"),
    ]


def test_replace_range_leaves_table_unchanged_on_failure_or_out_of_range_rows(
    spark, table
):
    with pytest.raises(Exception, match="made up"):
        table.replace_range(create_failing_df(spark), "id", 0, 99)
    with pytest.raises(ValueError, match="2 of the new rows"):
        table.replace_range(
            create_df_from_columns(spark, id=[1, 2, None], name=list("abc")), "id", 1, 1
        )
    assert (collect_tuples(table.read()), table.version().number) == ([(1, "old")], 1)


def test_clustered_table_distributes_skewed_key_and_rewrites_few_folders(
    spark, tmp_path, as_if_large
):
    table = VersionedTable(
        spark, unique_name("quotes"), str(tmp_path / "my quotes"), cluster_by="item"
    )
    skewed_df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, -1, id) AS item", "id", "map('a', id) AS tags"
    )
    table.publish(skewed_df)
    initial_folders = table.version().folders
    row_counts = [
        spark.read.parquet(f"{table.path}/data/{folder}").count()
        for folder in initial_folders
    ]
    assert (len(row_counts), table.read().columns) == (8, skewed_df.columns) and max(
        row_counts
    ) < 1500

    assert table.replace_range(skewed_df.filter("id = 4000"), "item", 4000, 4010) == (
        8,
        1,
    )
    assert (
        1
        <= len(set(initial_folders) - set(table.version().folders))
        == len(table.superseded_folders())
        <= 2
    )
    assert collect_tuples(table.read()) == collect_tuples(
        skewed_df.filter("item NOT BETWEEN 4001 AND 4010")
    )
    table.clear()
    assert (table.read().columns, table.read().count()) == (skewed_df.columns, 0)
    table.restore(1)
    assert table.compact() == 8 and collect_tuples(table.read()) == collect_tuples(
        skewed_df
    )
