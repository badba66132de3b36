"""Helpers for reading file streams and running streaming queries.

Every streaming job takes an ``inbox`` directory of Parquet files and an ``output`` directory, which also holds its
checkpoints so that the next run resumes where the last one stopped. By default a job processes the available files
and returns. Given a trigger ``interval`` such as ``"1 minute"``, it keeps running. ``files_per_batch`` limits the
size of each micro-batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from questframe.session import session_settings
from questframe.sources.tables import SCHEMAS
from questframe.streaming.current_table import StreamingUpsertTable

FILES_PER_BATCH = 1000

# Exact deduplication retains every key, so keep state on disk in RocksDB and checkpoint only the changelog.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession, inbox: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that land in ``inbox``, using the schema declared for ``table_name``."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(inbox)
    )


def build_append_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends to a Parquet directory with exactly-once semantics."""
    return stream_df.writeStream.format("parquet").option("path", path)


def upsert_stream(
    stream_df: DataFrame,
    table: StreamingUpsertTable,
    output: str,
    interval: str | None,
    prepare_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataFrame:
    """Upsert a stream into ``table``. ``prepare_batch`` must leave one version per key in each micro-batch.

    Compacts all processed batches into the main table, then returns its rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.record(prepare_batch(batch_df), batch_id)
        if (batch_id + 1) % table.batches_per_compaction == 0:
            table.compact()

    table_name = table.main.path.rpartition("/")[2]
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    run_streams(table.main.spark, output, interval, **{table_name: writer})
    table.compact()
    return table.main.read()


def run_streams(
    spark: SparkSession, output: str, interval: str | None, **writers: DataStreamWriter
) -> None:
    """Run the named writers concurrently until all queries terminate. If one fails, stop the others."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    missing_config = {
        name: value
        for name, value in _STATE_STORE_CONFIG.items()
        if spark.conf.get(name, None) is None
    }
    active_queries = []
    try:
        with session_settings(spark, missing_config):
            for name, writer in writers.items():
                active_queries.append(
                    writer.trigger(**trigger).start(
                        checkpointLocation=f"{output}/progress/{name}"
                    )
                )
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
