"""Export and import tables as single CSV files for exchange with other tools."""

from pyspark.sql import DataFrame, SparkSession

from questframe.operators.reshaping import create_literal_table
from questframe.sources.csv_single import read_single_csv, write_single_csv
from questframe.sources.files import validate_no_source_overwrite, size_in_bytes
from questframe.sources.tables import write_output


def export_csv_file(
    spark: SparkSession, table: str, output: str, order_by: str | None = None
) -> DataFrame:
    """Export a Parquet table to a single CSV file at ``output``, and return its size.

    ``order_by`` is a comma-separated list of sort columns. A rerun overwrites the file.
    """
    validate_no_source_overwrite(spark, table, output)
    write_single_csv(
        spark.read.parquet(table), output, order_by.split(",") if order_by else ()
    )
    return create_literal_table(
        spark, [(output, size_in_bytes(spark, output))], "file string, bytes bigint"
    )


def load_csv_file(
    spark: SparkSession, file: str, output: str, schema: str | None = None
) -> DataFrame:
    """Load one large CSV file in parallel, and write its rows with row numbers to ``<output>/records``.

    ``schema`` is a partial DDL schema, such as ``id bigint, seen timestamp``. Unlisted columns remain strings.
    """
    validate_no_source_overwrite(spark, file, f"{output}/records")
    return write_output(read_single_csv(spark, file, schema), output, "records")
