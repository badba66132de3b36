"""A versioned table with atomic commits that stays consistent across failed and retried writes."""

import json
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    count_if,
    floor,
    input_file_name,
    regexp_extract,
    spark_partition_id,
    xxhash64,
)

from questframe.functions.columns import column, quote_identifier
from questframe.functions.numeric import sum_columns
from questframe.operators.reshaping import create_empty_table
from questframe.scratch import unique_name
from questframe.session import compute_partition_count
from questframe.sources import files
from questframe.sources.catalog import AppendResult

SMALL_FOLDER_BYTES = 128 << 20
MAX_RANGES = 1024

_VERSION_DIGITS = 12
_RANGE_COLUMN = "_range"
_PARENT_FOLDER_PATTERN = rf"/([^/]+(?:/{_RANGE_COLUMN}=\d+)?)/[^/]+$"


class Version(NamedTuple):
    """A table snapshot: its data ``folders`` and the IDs of all ``batches`` committed so far."""

    number: int = 0
    folders: Sequence[str] = ()
    batches: Sequence[str] = ()


class RangeChanges(NamedTuple):
    """The number of rows removed and written by a range replacement."""

    removed: int
    written: int


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as Parquet folders under ``path`` and exposed through the view ``name``.

    Data folders are immutable, so every write creates new ones. A write commits atomically by renaming a numbered
    manifest of the table's folders into place, then updates the view. Readers never see a partial write, and running
    queries keep their snapshot. If two writers conflict, the second fails and can retry. All state is stored in
    files, so a later run can resume with a different catalog.

    With ``cluster_by``, large writes are range-partitioned on that column into at most ``MAX_RANGES`` folders.
    Reading, deleting or replacing a range of that column then touches only the folders that contain the range.
    """

    spark: SparkSession
    name: str
    path: str
    cluster_by: str | None = None

    def publish(self, df: DataFrame) -> None:
        """Create the table from ``df``, or replace its data and schema. ``df`` may read from the table itself.

        Earlier batch IDs are retained so that a late retry cannot append to the new contents.
        """
        base_version = self.version()
        self._commit(
            Version(base_version.number + 1, self._write(df), base_version.batches)
        )

    def append(self, df: DataFrame, batch_id: str) -> AppendResult:
        """Append ``df`` by column name unless ``batch_id`` is already committed. Creates the table if needed."""
        base_version = self.version()
        if batch_id in base_version.batches:
            # The previous attempt may have failed after committing but before updating the view.
            self._point_view(base_version)
            return AppendResult(0, 0)
        new_folders = self._write(
            self._matched(df, base_version) if base_version.folders else df
        )
        counts = (
            self._read(new_folders)
            .agg(count("*"), sum_columns(count(column(name)) for name in df.columns))
            .first()
        )
        self._commit(
            Version(
                base_version.number + 1,
                [*base_version.folders, *new_folders],
                [*base_version.batches, batch_id],
            )
        )
        return AppendResult(*counts)

    def replace_range(
        self, df: DataFrame, key: str, low: Any, high: Any
    ) -> RangeChanges:
        """Atomically replace the rows whose ``key`` is between ``low`` and ``high`` inclusive with ``df``.

        Readers never see the range empty or duplicated, and retries are idempotent. This requires every row of ``df``
        to have a non-null key within the range. ``df`` may read from the table itself.
        """
        base_version = self._latest()
        in_range = column(key).between(low, high)
        aligned_df = self._matched(df, base_version)
        out_of_range = ~in_range.eqNullSafe(True)
        new_folders = self._write(aligned_df)
        written_count, out_of_range_count = (
            self._read(new_folders).agg(count("*"), count_if(out_of_range)).first()
        )
        if out_of_range_count:
            raise ValueError(
                f"{out_of_range_count} of the new rows have no {key} from {low} to {high}."
            )
        match_counts = self._rows_per_folder(base_version, in_range)
        rewritten_folders = (
            self._write(self._read(list(match_counts)).filter(out_of_range))
            if match_counts
            else []
        )
        self._replace(
            base_version, list(match_counts), [*rewritten_folders, *new_folders]
        )
        return RangeChanges(sum(match_counts.values()), written_count)

    def clear_range(self, key: str, low: Any, high: Any) -> int:
        """Delete the rows whose ``key`` is between ``low`` and ``high`` inclusive, and return the number deleted.

        Scans the key column to find the affected folders and rewrites only those. Rows with a null key are kept, and
        no version is created if no rows match.
        """
        base_version = self._latest()
        in_range = column(key).between(low, high)
        if match_counts := self._rows_per_folder(base_version, in_range):
            self._replace(
                base_version,
                list(match_counts),
                self._write(
                    self._read(list(match_counts)).filter(~in_range.eqNullSafe(True))
                ),
            )
        return sum(match_counts.values())

    def clear(self) -> None:
        """Delete all rows, keeping the table, its schema and its batch IDs."""
        base_version = self._latest()
        self._replace(
            base_version,
            base_version.folders,
            self._write(
                create_empty_table(self.spark, self._read(base_version.folders).schema)
            ),
        )

    def compact(self, small_bytes: int = SMALL_FOLDER_BYTES) -> int:
        """Compact folders smaller than ``small_bytes`` into well-sized files, and return the number of folders merged.

        Every append adds a folder that readers must list. Larger folders are not read, so the cost scales with the
        data appended since the last compaction rather than with the table size.
        """
        base_version = self._latest()
        small_folders = [
            name
            for name in base_version.folders
            if files.size_in_bytes(self.spark, self._folder(name)) < small_bytes
        ]
        if len(small_folders) < 2:
            return 0
        self._replace(
            base_version,
            small_folders,
            self._write(self._read(small_folders).hint("rebalance")),
        )
        return len(small_folders)

    def restore(self, version_number: int) -> None:
        """Roll back to ``version_number`` without copying data. Rolled-back batches can be appended again.

        The rollback is committed as a new version, so it can itself be undone.
        """
        self._commit(
            self._earlier(version_number)._replace(number=self.version().number + 1)
        )

    def read(self) -> DataFrame:
        """Read the latest version, and create or update its view in the session's catalog."""
        self._point_view(self._latest())
        return self.spark.table(self.name)

    def read_version(self, version_number: int) -> DataFrame:
        """Read the table as of ``version_number``. Versions are numbered from 1."""
        return self._read(self._earlier(version_number).folders)

    def version(self) -> Version:
        """Return the latest version, or version 0 if nothing has been written yet."""
        manifest_names = files.list_matching_files(
            self.spark, f"{self.path}/versions", "[0-9]*"
        )
        return (
            Version(
                **json.loads(
                    files.read_text_file(
                        self.spark, self._note(int(max(manifest_names)))
                    )
                )
            )
            if manifest_names
            else Version()
        )

    def superseded_folders(self) -> list[str]:
        """List the folders the latest version does not reference. They can be deleted once no job is using them."""
        referenced_folders = set(self.version().folders)
        return [
            self._folder(name)
            for name in self._stored_folders()
            if name not in referenced_folders
        ]

    def _latest(self) -> Version:
        if not (latest := self.version()).folders:
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        return latest

    def _earlier(self, version_number: int) -> Version:
        """Load a version and check that its folders still exist, since a glob would silently skip missing ones."""
        if (
            manifest := files.read_text_file(self.spark, self._note(version_number))
        ) is None:
            raise FileNotFoundError(f"{self.name} has no version {version_number}.")
        version = Version(**json.loads(manifest))
        if missing_folders := set(version.folders) - set(self._stored_folders()):
            raise FileNotFoundError(
                f"Version {version_number} of {self.name} needs {sorted(missing_folders)}, which no longer exist."
            )
        return version

    def _matched(self, df: DataFrame, version: Version) -> DataFrame:
        existing_df = self._read(version.folders)
        if sorted(existing_df.dtypes) != sorted(df.dtypes):
            raise ValueError(
                f"Cannot append columns {df.dtypes} to {self.name}, which has {existing_df.dtypes}."
            )
        return df.select(*map(column, existing_df.columns))

    def _rows_per_folder(self, version: Version, condition: Column) -> dict[str, int]:
        folder = regexp_extract(input_file_name(), _PARENT_FOLDER_PATTERN, 1).alias(
            "folder"
        )
        return dict(
            self._read(version.folders)
            .filter(condition)
            .select(folder)
            .groupBy("folder")
            .count()
            .collect()
        )

    def _replace(
        self,
        base_version: Version,
        old_folders: Sequence[str],
        new_folders: Sequence[str],
    ) -> None:
        retained_folders = [
            name for name in base_version.folders if name not in old_folders
        ]
        self._commit(
            Version(
                base_version.number + 1,
                [*retained_folders, *new_folders],
                base_version.batches,
            )
        )

    def _write(self, df: DataFrame) -> list[str]:
        """Write ``df`` and return the new folders. Always writes at least one, so an empty ``df`` keeps its schema."""
        if self.cluster_by is not None:
            folder = unique_name("rows")
            _partition_by_range(df, self.cluster_by).write.partitionBy(
                _RANGE_COLUMN
            ).parquet(self._folder(folder))
            if range_folders := self._ranges_in(folder):
                return range_folders
            df = create_empty_table(self.spark, df.schema)
        folder = unique_name("rows")
        df.write.parquet(self._folder(folder))
        return [folder]

    def _stored_folders(self) -> list[str]:
        data_folders = files.list_subfolders(self.spark, f"{self.path}/data")
        return [
            name
            for folder in data_folders
            for name in self._ranges_in(folder) or [folder]
        ]

    def _ranges_in(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in sorted(files.list_subfolders(self.spark, self._folder(folder)))
        ]

    def _commit(self, version: Version) -> None:
        files.write_text_file(
            self.spark,
            self._note(version.number),
            json.dumps(version._asdict()),
            replace=False,
        )
        self._point_view(version)

    def _point_view(self, version: Version) -> None:
        """Point the view at ``version``. An existing view is altered, since replacing it would briefly drop it."""
        ddl_command = "ALTER" if self.spark.catalog.tableExists(self.name) else "CREATE"
        view = ".".join(
            quote_identifier(part.strip("`"))
            for part in re.findall(r"`[^`]*`|[^.]+", self.name)
        )
        self.spark.sql(
            f"{ddl_command} VIEW {view} AS SELECT * FROM parquet.{quote_identifier(self._pattern(version.folders))}"
        )

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.parquet(self._pattern(folders))

    def _pattern(self, folders: Sequence[str]) -> str:
        return f"{files.escape_glob(files.folder_uri(self.spark, self.path))}data/{{{','.join(folders)}}}"

    def _folder(self, name: str) -> str:
        return f"{self.path}/data/{name}"

    def _note(self, version_number: int) -> str:
        return f"{self.path}/versions/{version_number:0{_VERSION_DIGITS}}"


def _partition_by_range(df: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort ``df`` by ``key``, adding each row's folder number. A row hash salts skewed keys."""
    hashable_columns = [
        column(name)
        for name, dtype in df.dtypes
        if not re.search(r"map<|variant", dtype)
    ]
    partitioned_df = df.repartitionByRange(
        column(key), xxhash64(column(key), *hashable_columns)
    )
    tasks_per_folder = math.ceil(compute_partition_count(df.sparkSession) / MAX_RANGES)
    numbered_df = partitioned_df.withColumn(
        _RANGE_COLUMN, floor(spark_partition_id() / tasks_per_folder)
    )
    return numbered_df.sortWithinPartitions(_RANGE_COLUMN, column(key))
