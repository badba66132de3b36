"""A streaming upsert target whose per-batch write cost does not grow with the table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import LongType, StructField, StructType

from questframe.operators.reshaping import create_empty_table
from questframe.sources import files
from questframe.sources.keyed_folder import UpsertTable

_BATCH_PREFIX = "batch_"


@dataclass(frozen=True)
class StreamingUpsertTable:
    """A table that keeps the rows with the highest ``version`` per key, making late and replayed batches safe.

    A micro-batch touches nearly every partition, so merging each one would rewrite most of the table. Batches are
    instead staged in a changelog and compacted into ``main`` every ``batches_per_compaction`` batches and before
    the job returns. The same strategy applies regardless of table size.
    """

    main: UpsertTable
    version: Sequence[str]
    batches_per_compaction: int = 20

    def record(self, rows: DataFrame, batch: int) -> None:
        """Stage ``rows``, which must hold one version per key. A replayed batch overwrites its earlier attempt."""
        changes_df = rows.select(
            *self.main.schema.names, lit(batch).cast("bigint").alias("_batch")
        )
        changes_df.write.mode("overwrite").parquet(
            f"{self._changes}/{_BATCH_PREFIX}{batch}"
        )

    def compact(self) -> None:
        """Merge the staged batches into the main table. If interrupted, the next call completes the compaction."""
        spark = self.main.spark
        if files.find_entry_with_prefix(spark, self._changes, _BATCH_PREFIX) is None:
            return
        schema = StructType([*self.main.schema, StructField("_batch", LongType())])
        changes_df = spark.read.schema(schema).parquet(
            self._changes, recursiveFileLookup=True
        )
        version_window = Window.partitionBy(*self.main.keys).orderBy(
            *map(desc, [*self.version, "_batch"])
        )
        latest_df = changes_df.withColumn("_rank", rank().over(version_window)).filter(
            col("_rank") == 1
        )
        self.main.upsert(latest_df, self.version)
        create_empty_table(spark, schema).write.mode("overwrite").parquet(self._changes)

    @property
    def _changes(self) -> str:
        return f"{self.main.path}/_journal/changes"
