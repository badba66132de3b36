from unittest.mock import Mock

import pytest
from pyspark.sql.functions import xxhash64

from questframe.operators.ordering import with_row_position
from questframe.scratch import (
    ScratchSpace,
    checkpoint,
    materialize,
    new_scratch_path,
    get_checkpoint_dir,
)
from questframe.session import session_settings
from questframe.sources.files import size_in_bytes


def mock_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = mock_session("yarn", "hdfs:///shared/")
    first = new_scratch_path(session, "trial")
    second = new_scratch_path(session, "trial")
    assert first != second
    assert first.startswith("hdfs:///shared/trial")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_session(master, None))


def test_local_mode_sets_default_checkpoint_dir():
    session = mock_session("local[8]", None)
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_checkpoint_truncates_lineage(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/numbers")
    checkpointed_df = checkpoint(spark.read.parquet(f"{tmp_path}/numbers"))
    spark.range(1).write.mode("overwrite").parquet(f"{tmp_path}/numbers")
    assert checkpointed_df.count() == 5


def test_row_positions_are_stable_after_shuffle_output_loss(spark, as_if_large):
    df = spark.range(5000).withColumn("draw", xxhash64("id"))
    indexed_df = with_row_position(df, [], ["draw"]).orderBy("id")
    expected = indexed_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert indexed_df.collect() == expected


def test_session_settings_are_restored_after_exception(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "7",
    }
    with pytest.raises(KeyError), session_settings(spark, overrides):
        raise KeyError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_scratch_space_deletes_temp_tables_on_exit_and_keeps_materialized_results(
    spark,
):
    with ScratchSpace(spark) as scratch:
        temp_df = scratch.store(spark.range(5), "numbers")
        temp_files = temp_df.inputFiles()
        result = materialize(temp_df, "numbers")
        assert all(size_in_bytes(spark, path) for path in temp_files)
    assert not any(size_in_bytes(spark, path) for path in temp_files)
    assert result.count() == 5
