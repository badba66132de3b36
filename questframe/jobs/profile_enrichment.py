"""Enrich the achievement leaderboard with character profiles and publish both for a dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from questframe.concurrency import run_concurrently
from questframe.payloads import profiles
from questframe.payloads.responses import STATUS_OK
from questframe.sources.catalog import publish_table
from questframe.sources.csv_files import read_csv, write_csv
from questframe.sources.tables import SCHEMAS, write_output, read_raw_table


def enrich_profiles(
    spark: SparkSession,
    leaderboard: str,
    responses: str,
    output: str,
    table_prefix: str = "dashboard",
) -> DataFrame:
    """Join the leaderboard to the parsed profiles, publish both, and return the joined table.

    ``leaderboard`` is a CSV file or directory and ``responses`` is the path to the raw profile responses. The
    tables ``<table_prefix>_profiles`` and ``<table_prefix>_joined`` are stored under ``output``, alongside
    ``profile_chunks``, ``quarantine``, ``leaderboard_csv`` and ``joined_csv``. A rerun overwrites all outputs.
    """
    leaderboard_df = profiles.clean_leaderboard(
        read_csv(spark, leaderboard, SCHEMAS["leaderboard"])
    )
    classified = profiles.classify(
        read_raw_table(spark, responses, "profile_responses")
    )
    # Parse once to produce both the flattened profile chunks and the rejected responses.
    is_valid = col("status") == STATUS_OK
    parsed = classified.select(
        "status",
        when(is_valid, struct(*profiles.profile_columns())).alias("profile"),
        when(~is_valid, struct(*classified.drop("body").columns)).alias("response"),
    )
    chunks = write_output(parsed, output, "profile_chunks", partition_by=["status"])
    profile_table = f"{table_prefix}_profiles"
    joined_table = f"{table_prefix}_joined"

    def publish_tables() -> None:
        profiles_df = chunks.filter(is_valid).select("profile.*").distinct()
        publish_table(
            profiles.normalise_profiles(profiles_df),
            profile_table,
            f"{output}/profiles",
        )
        publish_table(
            profiles.enrich_leaderboard(spark.table(profile_table), leaderboard_df),
            joined_table,
            f"{output}/joined",
        )
        write_csv(spark.table(joined_table), f"{output}/joined_csv")

    run_concurrently(
        spark,
        publish_tables,
        lambda: write_csv(leaderboard_df, f"{output}/leaderboard_csv"),
        lambda: write_output(
            chunks.filter(~is_valid).select("response.*").distinct(),
            output,
            "quarantine",
        ),
    )
    return spark.table(joined_table)
