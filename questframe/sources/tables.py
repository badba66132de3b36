"""Schemas and Parquet read/write helpers for the game tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from questframe.scratch import new_scratch_path

logger = logging.getLogger(__name__)

_RESPONSE_FIELDS = "fetched_at timestamp, status_code int, payload string"

SCHEMAS = {
    "profile_responses": f"response_id bigint, realm string, player string, {_RESPONSE_FIELDS}",
    "achievement_responses": f"response_id bigint, realm string, player string, {_RESPONSE_FIELDS}",
    "raid_responses": f"""response_id bigint, endpoint string, guild string, guild_server string,
        report_id string, event_kind string, {_RESPONSE_FIELDS}""",
    "platform_responses": f"response_id bigint, endpoint string, app_id bigint, user_id bigint, {_RESPONSE_FIELDS}",
    "leaderboard": """unnamed_0 bigint, player string, realm string, achievement_points bigint,
        hours_played string, first_seen string, last_active string, unnamed_0_1 bigint""",
    "price_quotes": "quote_id bigint, item_id bigint, quoted_at timestamp, price double, received_at timestamp",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_raw_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read raw data with the schema of ``table_name``: JSON Lines if ``path`` ends in ``.jsonl``, else Parquet."""
    reader = spark.read.schema(SCHEMAS[table_name])
    if path.endswith(".jsonl"):
        return reader.option("timeZone", "UTC").json(path, mode="FAILFAST")
    return reader.parquet(path)


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def get_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for the result ``name`` under ``output_dir``, or in the shared scratch directory if unset."""
    path = f"{output_dir}/{name}" if output_dir else new_scratch_path(spark, name)
    logger.info("Writing %s to %s", name, path)
    return path


def write_output(
    df: DataFrame, output_dir: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to the path from :func:`get_output_path`, overwriting existing data, and read it back."""
    path = get_output_path(df.sparkSession, output_dir, name)
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
