"""Streaming ingestion of character profiles from API responses."""

from pyspark.sql import DataFrame, SparkSession

from questframe.operators.ordering import latest_per_key
from questframe.payloads.profiles import character_profiles, classify
from questframe.payloads.responses import FETCH_ORDER, rejected
from questframe.sources.keyed_folder import UpsertTable, load_hash_buckets
from questframe.streaming.arrivals import (
    FILES_PER_BATCH,
    build_append_writer,
    upsert_stream,
    read_file_stream,
    run_streams,
)
from questframe.streaming.current_table import StreamingUpsertTable


def ingest_profiles(
    spark: SparkSession,
    inbox: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append deduplicated profiles to ``<output>/profiles`` and return that table.

    Responses that yield no profile are written to ``<output>/quarantine``. The watermark is deliberately omitted so
    that late data is never dropped and identical profiles are deduplicated however far apart they arrive.
    """
    responses_df = read_file_stream(spark, inbox, "profile_responses", files_per_batch)
    deduplicated_df = character_profiles(responses_df).dropDuplicates()
    run_streams(
        spark,
        output,
        interval,
        profiles=build_append_writer(deduplicated_df, f"{output}/profiles"),
        quarantine=build_append_writer(
            rejected(classify(responses_df)), f"{output}/quarantine"
        ),
    )
    return spark.read.schema(deduplicated_df.schema).parquet(f"{output}/profiles")


def upsert_profiles(
    spark: SparkSession,
    inbox: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert each character's most recently fetched profile into ``<output>/current_profiles`` and return that table.

    ``buckets`` sets the number of partitions when the table is created.
    """
    responses_df = read_file_stream(spark, inbox, "profile_responses", files_per_batch)
    profiles_df = character_profiles(responses_df, keep=FETCH_ORDER)
    path = f"{output}/current_profiles"
    main_table = UpsertTable(
        spark,
        path,
        profiles_df.schema,
        ["id"],
        load_hash_buckets(spark, path, "id", buckets),
    )
    table = StreamingUpsertTable(main_table, FETCH_ORDER)
    return upsert_stream(
        profiles_df,
        table,
        output,
        interval,
        lambda batch_df: latest_per_key(batch_df, ["id"], FETCH_ORDER),
    )
