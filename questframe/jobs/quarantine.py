"""Validate raw responses and quarantine the invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from questframe.concurrency import map_concurrently
from questframe.operators.combining import union_by_name
from questframe.operators.ordering import drop_sparse_duplicates
from questframe.payloads import achievements, game_platform, profiles, raids
from questframe.payloads.responses import STATUS_OK
from questframe.sources.tables import write_output, read_table

CLASSIFIERS = {
    "profile_responses": profiles.classify,
    "achievement_responses": achievements.classify,
    "raid_responses": raids.classify,
    "platform_responses": game_platform.classify,
}


def quarantine_responses(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Split the four response tables into accepted and rejected rows, and return each response's status.

    ``<output>/<table>`` is partitioned into ``outcome=accepted`` and ``outcome=rejected``. A single write produces
    both partitions, so every response ends up in exactly one, with its status, request keys and raw payload.
    """

    def classify_and_write(source: str) -> DataFrame:
        classified = CLASSIFIERS[source](
            drop_sparse_duplicates(read_table(spark, data_dir, source), "response_id")
        )
        outcome = when(col("status") == STATUS_OK, "accepted").otherwise("rejected")
        written = write_output(
            classified.drop("body").withColumn("outcome", outcome),
            output,
            source,
            ["outcome"],
        )
        return written.select(lit(source).alias("source"), "response_id", "status")

    return union_by_name(map_concurrently(spark, classify_and_write, CLASSIFIERS))
