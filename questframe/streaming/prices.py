"""Streaming aggregation of monthly mean prices that handles late and duplicate quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from questframe.sources.keyed_folder import UpsertTable, Partitioning
from questframe.streaming.arrivals import (
    FILES_PER_BATCH,
    upsert_stream,
    read_file_stream,
)
from questframe.streaming.current_table import StreamingUpsertTable
from questframe.timeseries.monthly import monthly_means


def maintain_monthly_prices(
    spark: SparkSession,
    inbox: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert quote counts and mean price per item and month into ``<output>/monthly_prices`` and return them.

    The watermark is deliberately omitted so that each quote is counted once, in its event-time month, however late
    it or a duplicate arrives. Each batch emits only the changed months, and only their year partitions are rewritten.
    """
    quotes_df = read_file_stream(
        spark, inbox, "price_quotes", files_per_batch
    ).dropDuplicates(["quote_id"])
    monthly_df = monthly_means(
        quotes_df, ["item_id"], "quoted_at", "price"
    ).withColumnsRenamed(
        {"rows": "quotes", "finite_rows": "priced", "mean": "mean_price"}
    )
    partitioning = Partitioning("year", year("month_end"))
    main_table = UpsertTable(
        spark,
        f"{output}/monthly_prices",
        monthly_df.schema,
        ["item_id", "month_end"],
        partitioning,
    )
    # A month's quote count increases monotonically, so it serves as the row version.
    return upsert_stream(
        monthly_df,
        StreamingUpsertTable(main_table, version=["quotes"]),
        output,
        interval,
    )
