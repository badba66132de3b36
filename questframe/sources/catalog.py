"""Catalog table operations for dashboards: publish, read a range, append and delete."""

import json
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, count, struct
from pyspark.sql.types import StructType

from questframe.functions.columns import column, quote_identifier
from questframe.functions.numeric import sum_columns
from questframe.operators.reshaping import create_empty_table
from questframe.scratch import ScratchSpace, checkpoint, unique_name
from questframe.session import session_settings

_STATIC_OVERWRITE_SETTINGS = {"spark.sql.sources.partitionOverwriteMode": "static"}
_DYNAMIC_OVERWRITE_SETTINGS = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}


class AppendResult(NamedTuple):
    """The number of rows and non-null cells written by an append."""

    rows: int
    cells: int


def publish_table(
    df: DataFrame, name: str, path: str | None = None, partition_by: Sequence[str] = ()
) -> None:
    """Create or replace the table ``name`` from ``df``. ``path`` defaults to the session's warehouse."""
    writer = df.write.format("parquet").mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with session_settings(df.sparkSession, _STATIC_OVERWRITE_SETTINGS):
        (writer.option("path", path) if path else writer).saveAsTable(name)


def create_table(
    spark: SparkSession, name: str, schema: StructType, path: str | None = None
) -> None:
    """Create an empty table ``name`` with the given schema, replacing any existing table."""
    publish_table(create_empty_table(spark, schema), name, path)


def read_range(
    spark: SparkSession,
    name: str,
    key: str,
    low: Any,
    high: Any,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``columns`` (default: all) of the rows whose ``key`` is between ``low`` and ``high`` inclusive."""
    df = spark.table(name).filter(column(key).between(low, high))
    return df.select(*map(column, columns)) if columns else df


def append_rows(df: DataFrame, name: str) -> AppendResult:
    """Append ``df`` to a table, matching columns by name."""
    table_columns = df.sparkSession.table(name).columns
    if sorted(table_columns) != sorted(df.columns):
        raise ValueError(
            f"Cannot append columns {df.columns} to {name}, which has {table_columns}."
        )
    counts = df.agg(
        count("*"), sum_columns(count(column(field)) for field in table_columns)
    ).first()
    df.select(*map(column, table_columns)).write.insertInto(name)
    return AppendResult(*counts)


def truncate_table(spark: SparkSession, name: str) -> None:
    """Delete all rows, keeping the table and its schema."""
    with session_settings(spark, _STATIC_OVERWRITE_SETTINGS):
        create_empty_table(spark, spark.table(name).schema).write.insertInto(
            name, overwrite=True
        )


def clear_range(spark: SparkSession, name: str, key: str, low: Any, high: Any) -> None:
    """Delete the rows whose ``key`` is between ``low`` and ``high`` inclusive.

    For a partitioned table, only the affected partitions are rewritten, in a single dynamic overwrite. A dynamic
    overwrite skips partitions that receive no rows, so fully deleted partitions are then truncated explicitly.
    """
    table = spark.table(name)
    in_range = column(key).between(low, high).eqNullSafe(True)
    partition_columns = [
        field.name for field in spark.catalog.listColumns(name) if field.isPartition
    ]
    partition_key = struct(
        *[column(field).cast("string").alias(field) for field in partition_columns]
    )
    partition_matches = table.groupBy(partition_key.alias("_partition")).agg(
        bool_or(in_range).alias("_some"), bool_and(in_range).alias("_all")
    )
    affected_partitions = checkpoint(partition_matches.filter("_some"))
    partitions_to_rewrite = affected_partitions.filter(~col("_all"))
    if not partitions_to_rewrite.isEmpty():
        if partition_columns and _table_forces_static_overwrite(spark, name):
            raise ValueError(
                f"{name} has the option partitionOverwriteMode=static, so a write would replace it whole."
            )
        with ScratchSpace(spark) as scratch, session_settings(
            spark, _DYNAMIC_OVERWRITE_SETTINGS
        ):
            retained_df = table.filter(~in_range).join(
                partitions_to_rewrite, partition_key == col("_partition"), "semi"
            )
            scratch.store(retained_df, "kept_rows").write.insertInto(
                name, overwrite=True
            )
    empty_df = create_empty_table(spark, table.drop(*partition_columns).schema)
    for row in affected_partitions.filter("_all").toLocalIterator():
        _overwrite_partition(empty_df, name, row["_partition"].asDict())


def _table_forces_static_overwrite(spark: SparkSession, name: str) -> bool:
    """Return whether the table sets ``partitionOverwriteMode=static``, which overrides the session config."""
    metadata = json.loads(
        spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
        ).first()[0]
    )
    options = {
        option.lower(): value.lower()
        for option, value in metadata.get("storage_properties", {}).items()
    }
    return options.get("partitionoverwritemode") == "static"


def _overwrite_partition(
    df: DataFrame, name: str, partition_values: Mapping[str, str | None]
) -> None:
    """Overwrite one partition using an explicit spec, so the session's and table's overwrite modes have no effect."""

    def to_sql_literal(value: str | None) -> str:
        return (
            "NULL"
            if value is None
            else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        )

    spark = df.sparkSession
    view = unique_name("kept_rows")
    assignments = ", ".join(
        f"{quote_identifier(field)} = {to_sql_literal(value)}"
        for field, value in partition_values.items()
    )
    partition_spec = f"PARTITION ({assignments})" if assignments else ""
    df.createTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE IDENTIFIER(:name) {partition_spec} SELECT * FROM {view}",
            {"name": name},
        )
    finally:
        spark.catalog.dropTempView(view)
