import pyarrow.parquet as pq

from questframe.models import training
from questframe.scratch import checkpoint
from questframe.session import session_settings


def create_imbalanced_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id", "sin(id) AS x", "cos(3 * id) AS y", "int(id % 50 = 0) AS flag"
    )


def test_training_partition_count_scales_with_cores_not_shuffle_partitions(spark):
    num_cores = max(2, spark.sparkContext.defaultParallelism)
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(10 * num_cores)}):
        for num_rows, expected_partitions in (
            (1_000_000 * num_cores, num_cores),
            (6_000_000 * num_cores, 3 * num_cores),
        ):
            with training.cached_for_training(
                spark.range(100), "id", rows=num_rows
            ) as cached_df:
                assert cached_df.rdd.getNumPartitions() == expected_partitions
