"""Utilities for directories and small files on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_CONCATENATION = "fs.capability.paths.concat"


def write_text_file(
    spark: SparkSession, path: str, text: str, replace: bool = True
) -> None:
    """Write a small text file atomically, overwriting an existing file only if ``replace`` is set."""
    with folder_beside(spark, path) as staging_dir:
        fs, hadoop_path = resolve(spark, f"{staging_dir}/note")
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())
        replace_file(spark, f"{staging_dir}/note", path, replace)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or ``None`` if it does not exist."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def concatenate_files(spark: SparkSession, parts: Sequence[str], path: str) -> None:
    """Concatenate ``parts`` into a new file ``path`` in the same directory. The parts may be removed in the process.

    File systems with native concat, such as HDFS, only relink the blocks. Others copy the bytes through one stream.
    """
    fs, hadoop_path = resolve(spark, path)
    source_paths = [
        resolve(spark, part)[1] for part in parts if size_in_bytes(spark, part)
    ]
    use_native_concat = bool(source_paths) and fs.hasPathCapability(
        hadoop_path, _CONCATENATION
    )
    with closing(fs.create(hadoop_path, False)) as output_stream:
        for source_path in [] if use_native_concat else source_paths:
            with closing(fs.open(source_path)) as input_stream:
                input_stream.transferTo(output_stream)
    if use_native_concat:
        path_array = spark.sparkContext._gateway.new_array(
            spark._jvm.org.apache.hadoop.fs.Path, len(source_paths)
        )
        path_array[:] = source_paths
        fs.concat(hadoop_path, path_array)


def replace_file(
    spark: SparkSession, source: str, path: str, may_exist: bool = True
) -> None:
    """Rename a fully written file to ``path``. If ``may_exist`` is false, only the first of several writers succeeds."""
    fs, hadoop_path = resolve(spark, path)
    if fs.exists(hadoop_path) and (not may_exist or fs.isDirectory(hadoop_path)):
        raise FileExistsError(path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = (
        hadoop.Options.Rename.OVERWRITE if may_exist else hadoop.Options.Rename.NONE
    )
    context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(
        *(fs.makeQualified(p) for p in (resolve(spark, source)[1], hadoop_path)),
        options,
    )


def copy_file(spark: SparkSession, source: str, path: str) -> None:
    """Copy a file within or across file systems."""
    (source_fs, source_path), (target_fs, target_path) = resolve(
        spark, source
    ), resolve(spark, path)
    with closing(source_fs.open(source_path)) as input_stream, closing(
        target_fs.create(target_path, False)
    ) as output_stream:
        input_stream.transferTo(output_stream)


@contextmanager
def folder_beside(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory next to ``path``, from which files can be renamed to it. Deleted on exit."""
    staging_dir = f"{folder_uri(spark, path).rstrip('/').rpartition('/')[0]}/_staging_{uuid.uuid4().hex}"
    fs, hadoop_path = resolve(spark, staging_dir)
    try:
        yield staging_dir
    finally:
        fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def list_matching_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names of files directly in ``folder`` that match a glob. A missing directory gives an empty list."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    matches = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return [
        status.getPath().getName() for status in matches if not status.isDirectory()
    ]


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the immediate subdirectories of ``folder``, skipping the listing if it contains only files."""
    fs, hadoop_path = resolve(spark, folder)
    if fs.getContentSummary(hadoop_path).getDirectoryCount() <= 1:
        return []
    return [
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    ]


def list_folders_recursive(spark: SparkSession, root: str) -> list[str]:
    """List the relative paths of all directories under ``root``, including ``""`` for ``root`` itself."""
    subtrees = [
        (name, list_folders_recursive(spark, f"{root}/{name}"))
        for name in sorted(list_subfolders(spark, root))
    ]
    return [
        "",
        *(f"{name}/{path}".rstrip("/") for name, paths in subtrees for path in paths),
    ]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file or the total size of a directory, or 0 if ``path`` does not exist."""
    fs, hadoop_path = resolve(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def find_entry_with_prefix(spark: SparkSession, folder: str, prefix: str) -> str | None:
    """Return the name of any entry in ``folder`` that starts with ``prefix``, or ``None`` if there is none."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return None
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return next((name for name in names if name.startswith(prefix)), None)


def validate_no_source_overwrite(spark: SparkSession, source: str, output: str) -> None:
    """Raise ``ValueError`` if ``output`` is or contains ``source``, since overwriting it would destroy the input."""
    if folder_uri(spark, source).startswith(folder_uri(spark, output)):
        raise ValueError(
            f"The output {output} must not be or contain the input {source}."
        )


def folder_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI with a trailing slash."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's Hadoop configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
