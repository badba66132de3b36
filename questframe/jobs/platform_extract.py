"""Flatten the game platform's raw responses into one table per endpoint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from questframe.concurrency import map_concurrently
from questframe.operators.combining import union_by_name
from questframe.operators.ordering import drop_sparse_duplicates
from questframe.payloads import game_platform
from questframe.payloads.responses import STATUS_OK
from questframe.scratch import ScratchSpace, checkpoint
from questframe.sources.tables import write_output, read_raw_table


def extract_platform(spark: SparkSession, responses: str, output: str) -> DataFrame:
    """Write one table per endpoint, and return the response, rejection and record counts for each endpoint.

    ``responses`` is the path to the raw platform responses. ``output`` contains one folder per endpoint and a
    ``quarantine`` table whose ``status`` flags private profiles. A rerun overwrites them. A well-formed response with
    no records is not rejected.
    """
    raw_responses = drop_sparse_duplicates(
        read_raw_table(spark, responses, "platform_responses"), "response_id"
    )
    is_rejected = ~col("status").isin(STATUS_OK, "incomplete")
    classified = (
        game_platform.classify(raw_responses)
        .drop("body")
        .withColumn("rejected", is_rejected)
    )
    # Partition payloads by endpoint so that each table scans only its own partition.
    partition_key = when(
        ~col("rejected") & col("endpoint").isin(*game_platform.FLATTENERS),
        col("endpoint"),
    )
    with ScratchSpace(spark) as scratch:
        partitioned = scratch.store(
            classified.withColumn("shelf", partition_key), "shelves", ["shelf"]
        )
        return checkpoint(_write_tables(partitioned, output))


def _write_tables(partitioned: DataFrame, output: str) -> DataFrame:
    def write_endpoint(endpoint: str) -> DataFrame:
        table = write_output(
            game_platform.FLATTENERS[endpoint](
                partitioned.filter(col("shelf") == endpoint)
            ),
            output,
            endpoint,
        )
        return table.select(lit(endpoint).alias("endpoint"))

    write_output(
        partitioned.filter(col("shelf").isNull() & col("rejected")).drop(
            "shelf", "rejected"
        ),
        output,
        "quarantine",
    )
    tables = map_concurrently(
        partitioned.sparkSession, write_endpoint, game_platform.FLATTENERS
    )
    record_counts = union_by_name(tables).groupBy("endpoint").count()
    response_counts = partitioned.groupBy("endpoint").agg(
        count("*").alias("responses"), count_if("rejected").alias("rejected")
    )
    return (
        response_counts.join(record_counts, "endpoint", "left")
        .withColumn("records", coalesce("count", lit(0)))
        .drop("count")
    )
