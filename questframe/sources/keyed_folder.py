"""Upserts by key into a partitioned directory of plain data files."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, pmod, rank, when, xxhash64
from pyspark.sql.types import IntegerType, StructField, StructType

from questframe.functions.columns import column
from questframe.operators.reshaping import create_empty_table
from questframe.session import compute_partition_count
from questframe.sources import csv_files, files

BUCKET_BYTES = 256 << 20

_BUCKET_PREFIX = "bucket_of_"
_MAX_EXPLICIT_PARTITIONS = 16


class FileFormat(NamedTuple):
    """A Spark file format with its read and write options."""

    name: str
    read_options: Mapping[str, str]
    write_options: Mapping[str, str]


PARQUET = FileFormat("parquet", {}, {})
CSV = FileFormat("csv", csv_files.READ_OPTIONS, csv_files.WRITE_OPTIONS)


class Partitioning(NamedTuple):
    """A partition column name and the integer expression that derives its value from the key columns."""

    name: str
    value: Column

    def partition(self, num_splits: int) -> Column:
        """Return the expression for a row's partition."""
        return self.value


class HashBuckets(NamedTuple):
    """Hash partitioning on ``key`` whose bucket count grows with the table, using linear hashing (Litwin, 1980).

    Buckets are split in round-robin order whenever their average size exceeds ``bucket_bytes``. Each split moves
    about half of one bucket's keys into a new last bucket and leaves the other buckets unchanged.
    """

    key: str
    initial: int
    bucket_bytes: int

    @property
    def name(self) -> str:
        """The name of the partition column."""
        return f"{_BUCKET_PREFIX}{self.initial}"

    def partition(self, num_splits: int) -> Column:
        """Return the expression for a row's bucket after ``num_splits`` splits."""
        num_buckets = self.initial + num_splits
        key_hash = xxhash64(self.key)
        unsplit_bucket, split_bucket = (
            pmod(key_hash, lit(factor * self._turn(num_buckets))) for factor in (1, 2)
        )
        return (
            when(split_bucket < num_buckets, split_bucket)
            .otherwise(unsplit_bucket)
            .cast("int")
        )

    def splits_for(self, size_in_bytes: int) -> int:
        """Return the number of splits required for a table of the given size."""
        return math.ceil(size_in_bytes / self.bucket_bytes) - self.initial

    def divided(self, current_splits: int, target_splits: int) -> set[int]:
        """Return the buckets that lose or gain keys when going from ``current_splits`` to ``target_splits``."""
        new_buckets = range(self.initial + current_splits, self.initial + target_splits)
        return {*new_buckets, *(bucket - self._turn(bucket) for bucket in new_buckets)}

    def _turn(self, num_buckets: int) -> int:
        """Return the bucket count at the start of the current round of splits."""
        return self.initial << (num_buckets // self.initial).bit_length() - 1


def load_hash_buckets(
    spark: SparkSession,
    path: str,
    key: str,
    num_buckets: int | None = None,
    bucket_bytes: int = BUCKET_BYTES,
) -> HashBuckets:
    """Load the bucketing of ``path``. A new table starts with ``num_buckets``, by default one per shuffle partition."""
    if bucket_dir := files.find_entry_with_prefix(spark, path, _BUCKET_PREFIX):
        num_buckets = int(bucket_dir.removeprefix(_BUCKET_PREFIX).split("=")[0])
    return HashBuckets(key, num_buckets or compute_partition_count(spark), bucket_bytes)


def merge_latest_records(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    """Return all rows with the highest version for each key, preferring ``incoming_df`` on ties."""
    combined_df = existing_df.withColumn("_new", lit(False)).unionByName(
        incoming_df.withColumn("_new", lit(True))
    )
    newest_first = Window.partitionBy(*keys).orderBy(
        *map(desc, [*version_columns, "_new"])
    )
    return (
        combined_df.withColumn("_rank", rank().over(newest_first))
        .filter(col("_rank") == 1)
        .drop("_new", "_rank")
    )


class _TableState(NamedTuple):
    """The number of bucket splits, and the ``pending`` partitions whose current contents are in the journal."""

    splits: int = 0
    pending: Sequence[int] = ()


@dataclass(frozen=True)
class UpsertTable:
    """A file-based table in which incoming rows replace all existing rows with the same ``keys``.

    Only the affected partitions are read and rewritten, and hash buckets are split as the table grows, so the cost of
    upserting one key is independent of table size. Changes go to a write-ahead journal first, so a run that fails
    while overwriting partitions loses no data and is completed by the next run. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    partitioning: Partitioning | HashBuckets
    file_format: FileFormat = PARQUET

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if nothing has been written yet."""
        return self._current(self._state()).drop(self.partitioning.name)

    def lookup(self, **key: object) -> DataFrame:
        """Return the rows with the given key values, reading only the partition that can contain them."""
        state = self._state()
        key_literals = [
            lit(value).cast(self.schema[name].dataType).alias(name)
            for name, value in key.items()
        ]
        partition = (
            self.spark.range(1)
            .select(*key_literals)
            .select(self.partitioning.partition(state.splits))
            .first()[0]
        )
        df = self._current(state, [partition]).filter(
            col(self.partitioning.name) == partition
        )
        for name, value in key.items():
            df = df.filter(col(name) == value)
        return df.drop(self.partitioning.name)

    def upsert(
        self,
        df: DataFrame,
        version_columns: Sequence[str] = (),
        deletion: Column | None = None,
    ) -> None:
        """Upsert ``df``, which must contain only one version of each key. This operation is idempotent.

        Existing rows with a higher version are kept. Rows matching ``deletion`` delete the existing rows for their
        key and are not stored themselves. ``df`` is read twice, so it should be materialised.
        """
        state = self._state()
        partition_column = self.partitioning.name
        is_deleted = (lit(False) if deletion is None else deletion).alias("_deleted")
        incoming_df = self._placed(
            df.select(*map(column, self.schema.names), is_deleted), state.splits
        )
        if state.pending:
            self._apply_journal(state, may_empty=True)
        if not self.has_partitions():
            self._overwrite_partitions(incoming_df)
        elif affected_partitions := [
            row[0] for row in incoming_df.select(partition_column).distinct().collect()
        ]:
            existing_df = self._stored(affected_partitions).withColumn(
                "_deleted", lit(False)
            )
            merged_df = merge_latest_records(
                existing_df, incoming_df, self.keys, version_columns
            )
            self._replace(
                merged_df,
                _TableState(state.splits, affected_partitions),
                may_empty=deletion is not None,
            )
        if isinstance(self.partitioning, HashBuckets):
            self._split_buckets(state.splits)

    def has_partitions(self) -> bool:
        """Return whether any partition has been written to the table directory."""
        return (
            files.find_entry_with_prefix(
                self.spark, self.path, f"{self.partitioning.name}="
            )
            is not None
        )

    def _split_buckets(self, current_splits: int) -> None:
        total_bytes, journal_bytes = (
            files.size_in_bytes(self.spark, path)
            for path in (self.path, f"{self.path}/_journal")
        )
        if (
            target_splits := self.partitioning.splits_for(total_bytes - journal_bytes)
        ) > current_splits:
            affected_buckets = sorted(
                self.partitioning.divided(current_splits, target_splits)
            )
            rebucketed_df = self._placed(
                self._stored(affected_buckets), target_splits
            ).withColumn("_deleted", lit(False))
            self._replace(
                rebucketed_df,
                _TableState(target_splits, affected_buckets),
                may_empty=True,
            )

    def _placed(self, df: DataFrame, num_splits: int) -> DataFrame:
        return df.withColumn(
            self.partitioning.name, self.partitioning.partition(num_splits)
        )

    def _state(self) -> _TableState:
        return _TableState(
            **json.loads(
                files.read_text_file(self.spark, f"{self.path}/_journal/state.json")
                or "{}"
            )
        )

    def _set_state(self, state: _TableState) -> None:
        files.write_text_file(
            self.spark, f"{self.path}/_journal/state.json", json.dumps(state._asdict())
        )

    def _journal(self) -> DataFrame:
        reader = self.spark.read.schema(self._stored_schema.add("_deleted", "boolean"))
        return reader.parquet(f"{self.path}/_journal/partitions")

    @property
    def _stored_schema(self) -> StructType:
        return StructType(
            [*self.schema, StructField(self.partitioning.name, IntegerType())]
        )

    def _current(
        self, state: _TableState, partitions: Sequence[int] | None = None
    ) -> DataFrame:
        if not state.pending:
            return self._stored(partitions)
        committed_df = self._stored(partitions).filter(
            ~col(self.partitioning.name).isin(state.pending)
        )
        return committed_df.unionByName(
            self._journal().filter(~col("_deleted")).drop("_deleted")
        )

    def _stored(self, partitions: Sequence[int] | None) -> DataFrame:
        """Read the given partitions, or all if ``None``. A small set is loaded by path to avoid a full file listing."""
        if partitions is None or len(partitions) > _MAX_EXPLICIT_PARTITIONS:
            paths = [self.path] * self.has_partitions()
        else:
            paths = [
                path
                for path in map(self._folder, partitions)
                if files.exists(self.spark, path)
            ]
        if not paths:
            return create_empty_table(self.spark, self._stored_schema)
        reader = self.spark.read.format(self.file_format.name).options(
            **self.file_format.read_options
        )
        df = reader.schema(self._stored_schema).load(paths, basePath=self.path)
        return (
            df
            if partitions is None
            else df.filter(col(self.partitioning.name).isin(partitions))
        )

    def _replace(self, df: DataFrame, state: _TableState, may_empty: bool) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/_journal/partitions")
        self._set_state(state)
        self._apply_journal(state, may_empty)

    def _apply_journal(self, state: _TableState, may_empty: bool) -> None:
        journal_df = self._journal()
        self._overwrite_partitions(journal_df)
        if may_empty:
            # A dynamic overwrite skips partitions that receive no rows, so truncate those explicitly.
            non_empty_partitions = (
                journal_df.filter(~col("_deleted"))
                .select(self.partitioning.name)
                .distinct()
                .collect()
            )
            for partition_path in map(
                self._folder,
                set(state.pending) - {row[0] for row in non_empty_partitions},
            ):
                if files.exists(self.spark, partition_path):
                    self._writer(create_empty_table(self.spark, self.schema)).save(
                        partition_path
                    )
        self._set_state(_TableState(state.splits))

    def _overwrite_partitions(self, df: DataFrame) -> None:
        partition_column = self.partitioning.name
        retained_df = (
            df.filter(~col("_deleted"))
            .drop("_deleted")
            .hint("rebalance", partition_column)
        )
        self._writer(retained_df).option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(partition_column).save(self.path)

    def _folder(self, partition: int) -> str:
        return f"{self.path}/{self.partitioning.name}={partition}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write.format(self.file_format.name)
            .options(**self.file_format.write_options)
            .mode("overwrite")
        )
