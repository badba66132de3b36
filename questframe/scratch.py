"""Checkpoints and intermediate results, written to shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questframe.session import session_settings
from questframe.sources.files import resolve

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Upstream shuffle files are not needed once a result is materialized, so delete them without waiting for GC.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="questframe-"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a directory or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{unique_name(prefix)}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def checkpoint_with_count(
    df: DataFrame, weight: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return it with its row count, or with the sum of ``weight`` if given."""
    checkpointed_df = checkpoint(df)
    return checkpointed_df, count_rows(checkpointed_df, weight)


def count_rows(df: DataFrame, weight: Column | None = None) -> int:
    """Return the row count, or the sum of ``weight`` if given."""
    return df.count() if weight is None else df.agg(F.sum(weight)).first()[0] or 0


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a scratch path as compressed Parquet and read it back.

    Unlike :func:`checkpoint`, this allows column and partition pruning on later reads.
    """
    return _write_and_reload(
        df, new_scratch_path(df.sparkSession, prefix), partition_by
    )


class ScratchSpace:
    """Context manager for a job's temporary tables. They are deleted on exit, so results must not depend on them."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._root = new_scratch_path(spark, "working")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, root_path = resolve(self._spark, self._root)
        fs.delete(root_path, True)

    def folder(self, prefix: str) -> str:
        """Return a unique path that is deleted when the context exits."""
        return f"{self._root}/{unique_name(prefix)}"

    def store(
        self, df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Materialize ``df`` as Parquet files that are deleted when the context exits. See :func:`materialize`."""
        return _write_and_reload(df, self.folder(prefix), partition_by)


def _write_and_reload(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
