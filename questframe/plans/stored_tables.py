"""Queries that publish, append to and delete from catalog tables. Each run uses a uniquely named table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, zeroifnull

from questframe.functions.temporal import utc_year
from questframe.operators.combining import align_columns, union_by_name
from questframe.operators.ordering import drop_copies
from questframe.operators.reshaping import create_literal_table
from questframe.scratch import checkpoint, unique_name
from questframe.sources import catalog
from questframe.sources.tables import get_output_path, read_table
from questframe.sources.versioned_table import VersionedTable

POINTS_RANGE = (10_000, 20_000)
CLEARED_YEAR = 2020
OVERWRITE_YEARS = (2021, 2022)


def table_publish_range_read(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the raw leaderboard, overwrite it, and read back the rows with 10,000 to 20,000 points."""
    leaderboard = read_table(spark, data_dir, "leaderboard")
    table_name = unique_name("leaderboard")
    path = get_output_path(spark, output, "leaderboard")
    catalog.publish_table(leaderboard, table_name, path)
    catalog.publish_table(leaderboard, table_name, path)
    columns = ["player", "realm", "achievement_points", "hours_played"]
    return catalog.read_range(
        spark, table_name, "achievement_points", *POINTS_RANGE, columns
    )


def table_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the quotes to a table in three batches by arrival year, and return each batch's write metrics."""
    quotes = read_table(spark, data_dir, "price_quotes")
    table_name = unique_name("quote_archive")
    catalog.create_table(
        spark,
        table_name,
        quotes.schema,
        get_output_path(spark, output, "quote_archive"),
    )
    report_rows = []
    for batch_id, batch_filter in enumerate(_arrival_batch_filters(), start=1):
        metrics = catalog.append_rows(quotes.filter(batch_filter), table_name)
        report_rows.append(
            (batch_id, metrics.rows, metrics.cells, spark.table(table_name).count())
        )
    return create_literal_table(
        spark,
        report_rows,
        "batch int, rows_appended bigint, cells_appended bigint, table_rows bigint",
    )


def table_clear(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Partition the quotes by year, delete 2020, truncate the table, and return row counts per year at each stage."""
    quotes = read_table(spark, data_dir, "price_quotes").withColumn(
        "quote_year", utc_year(col("quoted_at"))
    )
    table_name = unique_name("quotes_by_year")
    catalog.publish_table(
        quotes,
        table_name,
        get_output_path(spark, output, "quotes_by_year"),
        partition_by=["quote_year"],
    )

    def snapshot_counts(stage: str) -> DataFrame:
        return checkpoint(
            spark.table(table_name).groupBy("quote_year").agg(count("*").alias(stage))
        )

    initial_counts = snapshot_counts("rows_before")
    catalog.clear_range(spark, table_name, "quote_year", CLEARED_YEAR, CLEARED_YEAR)
    counts_after_delete = snapshot_counts("rows_after_range")
    catalog.truncate_table(spark, table_name)
    return align_columns(
        [initial_counts, counts_after_delete, snapshot_counts("rows_after_all")],
        ["quote_year"],
        "left",
    ).fillna(0)


def table_range_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the raw quotes, overwrite 2021 and 2022 with deduplicated rows, and count rows per year before and after.

    The table is clustered by year, so the overwrite skips directories that do not overlap the range.
    """
    quotes = read_table(spark, data_dir, "price_quotes").withColumn(
        "quote_year", utc_year(col("quoted_at"))
    )
    path = get_output_path(spark, output, "repaired_quotes")
    table = VersionedTable(
        spark, unique_name("repaired_quotes"), path, cluster_by="quote_year"
    )
    table.publish(quotes)
    original_df = table.read_version(table.version().number)
    deduplicated_df = drop_copies(
        catalog.read_range(spark, table.name, "quote_year", *OVERWRITE_YEARS),
        "quote_id",
    )
    table.replace_range(deduplicated_df, "quote_year", *OVERWRITE_YEARS)
    snapshots = {"rows_before": original_df, "rows_after": table.read()}
    counts = [
        df.groupBy("quote_year").agg(count("*").alias(stage))
        for stage, df in snapshots.items()
    ]
    return align_columns(counts, ["quote_year"])


def table_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count rows per year in every version of a quote archive, using time travel after the last write.

    Versions 1 to 3 append the quotes by arrival year. The remaining steps delete 2020, compact the table, truncate it
    and restore version 3. A no-op ``step`` reports the same ``version`` as the previous step.
    """
    quotes = read_table(spark, data_dir, "price_quotes").withColumn(
        "quote_year", utc_year(col("quoted_at"))
    )
    table = VersionedTable(
        spark,
        unique_name("quote_history"),
        get_output_path(spark, output, "quote_history"),
    )
    version_by_step = {}
    for batch_id, batch_filter in enumerate(_arrival_batch_filters(), start=1):
        table.append(quotes.filter(batch_filter), str(batch_id))
        version_by_step[f"append {batch_id}"] = batch_id
    steps = {
        "clear range": lambda: table.clear_range(
            "quote_year", CLEARED_YEAR, CLEARED_YEAR
        ),
        "compact": table.compact,
        "clear": table.clear,
        "restore": lambda: table.restore(version_by_step["append 3"]),
    }
    for step, operation in steps.items():
        operation()
        version_by_step[step] = table.version().number

    snapshots_df = union_by_name(
        table.read_version(version).select(lit(version).alias("version"), "quote_year")
        for version in set(version_by_step.values())
    )
    counts = snapshots_df.groupBy("version", "quote_year").agg(
        count("*").alias("quotes")
    )
    history = create_literal_table(
        spark, list(version_by_step.items()), "step string, version int"
    ).join(counts, "version", "left")
    return history.select(
        "step", "version", "quote_year", zeroifnull("quotes").alias("quotes")
    )


def _arrival_batch_filters() -> list[Column]:
    year = utc_year(col("received_at"))
    return [year < 2020, year.between(2020, 2022), year > 2022]
