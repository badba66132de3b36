"""Read and write a single large CSV file in parallel, for tools that do not accept a directory of part files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, from_csv, from_json, lit, when
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, TimestampType

from questframe.functions.columns import column, reserve_unique_name
from questframe.functions.temporal import format_utc_timestamp
from questframe.session import session_settings
from questframe.sources import files
from questframe.sources.csv_files import nested_as_json
from questframe.sources.csv_folder import NULL_TOKENS, as_columns, named
from questframe.sources.csv_records import as_field, assemble_records, fields_of

RECORD_NO = "record_no"

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_single_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Create or replace the UTF-8 file ``path``, with a header and no index. A failed write leaves the old file intact.

    Nulls are written as empty fields, timestamps in UTC with microsecond precision, and nested columns as JSON.
    """
    spark = df.sparkSession
    flat_df = nested_as_json(df)
    string_columns = [
        (
            format_utc_timestamp(column(field.name), _TIMESTAMP_FORMAT)
            if isinstance(field.dataType, TimestampType)
            else column(field.name).cast("string")
        )
        for field in flat_df.schema
    ]
    header = (
        spark.range(1)
        .select(_format_csv_record([lit(name) for name in df.columns]))
        .first()[0]
    )
    ordered_df = flat_df.orderBy(*map(column, order_by)) if order_by else flat_df
    with files.folder_beside(spark, path) as staging_dir:
        ordered_df.select(_format_csv_record(string_columns)).write.text(
            staging_dir, compression="none", lineSep="\n"
        )
        part_files = sorted(
            files.list_matching_files(spark, staging_dir, "part-*"),
            key=lambda name: (int(name.split("-")[1]), name),
        )
        files.write_text_file(spark, f"{staging_dir}/header", f"{header}\n")
        files.concatenate_files(
            spark,
            [f"{staging_dir}/{name}" for name in ("header", *part_files)],
            f"{staging_dir}/whole",
        )
        files.replace_file(spark, f"{staging_dir}/whole", path)


def read_single_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read a CSV file in the :mod:`.csv_records` dialect, prepending a zero-based ``record_no`` column.

    Column names come from the header. Columns in ``schema`` are cast to their declared type, with invalid values set
    to null; the rest remain strings. Missing fields and ``null_tokens`` become null, and extra fields are dropped.
    ``split_bytes`` sets the input split size per task (default: Spark's own) and does not affect the result.
    """
    lines = spark.read.text(files.escape_glob(path), lineSep="\n")
    with session_settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": str(split_bytes)} if split_bytes else {},
    ):
        records = assemble_records(lines).withColumn("values", fields_of(col("record")))
    header = records.filter(col(RECORD_NO) == 0).select(named(col("values"))).first()
    if header is None:
        raise ValueError(f"{path} has no header.")
    used_names = {RECORD_NO}
    column_names = [reserve_unique_name(name, used_names) for name in header[0]]
    data_df = records.filter(col(RECORD_NO) > 0).withColumn(
        RECORD_NO, col(RECORD_NO) - 1
    )
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema or []
    typed_columns = {
        field.name: _parse_field(column(field.name), field.dataType) for field in fields
    }
    return as_columns(data_df, column_names, null_tokens, keep=[RECORD_NO]).withColumns(
        typed_columns
    )


def _format_csv_record(string_columns: Sequence[Column]) -> Column:
    """Join the columns into a CSV record. A single empty field is quoted to avoid writing a blank line."""
    record = concat_ws(",", *map(as_field, string_columns))
    return (
        when(record == "", '""').otherwise(record)
        if len(string_columns) == 1
        else record
    )


def _parse_field(raw_value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return from_json(raw_value, data_type)
    if isinstance(data_type, TimestampType):
        return from_csv(raw_value, "instant timestamp", {"timeZone": "UTC"})["instant"]
    return raw_value.try_cast(data_type)
