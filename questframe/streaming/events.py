"""Streaming upserts of combat events. Each refetch replaces all events for its report and event kind."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer

from questframe.operators.ordering import latest_per_key
from questframe.payloads.responses import FETCH_ORDER, parse_bodies
from questframe.sources.keyed_folder import UpsertTable, load_hash_buckets
from questframe.streaming.arrivals import (
    FILES_PER_BATCH,
    upsert_stream,
    read_file_stream,
)
from questframe.streaming.current_table import StreamingUpsertTable

_KEY_COLUMNS = ("report_id", "event_kind")
_PAYLOAD_SCHEMA = """struct<events: array<struct<
    timestamp: bigint, type: string, sourceID: bigint, targetID: bigint,
    ability: struct<guid: bigint>, amount: bigint>>>"""


def maintain_report_events(
    spark: SparkSession,
    inbox: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert the latest events per report and event kind into ``<output>/current_events`` and return them.

    An empty event list is stored as a tombstone row with a null ``pos``, so that a late-arriving older list cannot
    restore deleted events. ``buckets`` sets the number of partitions when the table is created.
    """
    responses_df = read_file_stream(
        spark, inbox, "raid_responses", files_per_batch
    ).filter(col("endpoint") == "events")
    lists = (
        parse_bodies(responses_df, _PAYLOAD_SCHEMA)
        .select(*_KEY_COLUMNS, *FETCH_ORDER, "body.events")
        .dropna()
    )
    path = f"{output}/current_events"
    partitioning = load_hash_buckets(spark, path, "report_id", buckets)
    table = StreamingUpsertTable(
        UpsertTable(
            spark,
            path,
            _extract_latest_events(lists).schema,
            _KEY_COLUMNS,
            partitioning,
        ),
        FETCH_ORDER,
    )
    current_df = upsert_stream(lists, table, output, interval, _extract_latest_events)
    return current_df.filter(col("pos").isNotNull()).drop("fetched_at")


def _extract_latest_events(lists: DataFrame) -> DataFrame:
    events_df = latest_per_key(lists, _KEY_COLUMNS, FETCH_ORDER).select(
        "*", posexplode_outer("events").alias("pos", "event")
    )
    return events_df.select(
        *_KEY_COLUMNS,
        "pos",
        *FETCH_ORDER,
        col("event.timestamp").alias("timestamp_ms"),
        col("event.type").alias("event_type"),
        col("event.sourceID").alias("source_id"),
        col("event.targetID").alias("target_id"),
        col("event.ability.guid").alias("ability_guid"),
        col("event.amount").alias("amount"),
    )
