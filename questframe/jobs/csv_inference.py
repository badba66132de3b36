"""Union folders of CSV files into typed tables, inferring the schema from the files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    struct,
    when,
)

from questframe.concurrency import map_concurrently
from questframe.functions.columns import column
from questframe.functions.numeric import DECIMAL_PATTERN, finite_or_null, parse_integer
from questframe.operators.combining import union_by_name
from questframe.operators.reshaping import create_empty_table, create_literal_table
from questframe.scratch import ScratchSpace
from questframe.session import session_settings
from questframe.sources.csv_files import write_csv
from questframe.sources.csv_folder import CsvFolder, as_columns
from questframe.sources.files import (
    list_folders_recursive,
    validate_no_source_overwrite,
)
from questframe.sources.tables import write_output

# Strings that data tools commonly write for missing values.
NULL_VALUES = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")
# Order matters: a column is assigned the first type that parses all of its values.
PARSERS = {
    "bigint": parse_integer,
    "double": lambda text: when(
        text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
    ),
    "boolean": lambda text: when(
        lower(text).isin("true", "false"), lower(text) == "true"
    ),
    "string": lambda text: text,
}

_SUMMARY_SCHEMA = """folder string, column_name string, column_type string, row_count bigint, filled bigint,
    distinct_values bigint"""


def stack_typed_folders(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Union the CSV files in each folder at or below ``root``, and return each column's inferred type and counts.

    The combined rows are written to ``rows.parquet`` and ``rows.csv`` under ``<output>/<folder>``. Records with more
    fields than their header are written to ``quarantine.parquet``. A rerun overwrites these outputs.
    """
    validate_no_source_overwrite(spark, root, output)
    validate_no_source_overwrite(spark, output, root)

    def process_folder(folder: str) -> DataFrame:
        return _union_csv_files(
            spark, CsvFolder(spark, f"{root}/{folder}"), folder, f"{output}/{folder}"
        )

    # Headers may use names that differ only in case.
    with session_settings(spark, {"spark.sql.caseSensitive": "true"}):
        summaries = map_concurrently(
            spark, process_folder, list_folders_recursive(spark, root)
        )
    return union_by_name([create_empty_table(spark, _SUMMARY_SCHEMA), *summaries])


def _union_csv_files(
    spark: SparkSession, source: CsvFolder, folder: str, output: str
) -> DataFrame:
    with ScratchSpace(spark) as scratch:
        source.load(scratch)
        if not (names := source.column_names()):
            return create_empty_table(spark, _SUMMARY_SCHEMA)
        records = scratch.store(source.records(names), "records")
        write_output(
            records.filter(isnotnull("overlong")).drop("values"),
            output,
            "quarantine.parquet",
        )
        records = records.filter(isnull("overlong"))
        cells = records.select(posexplode("values").alias("position", "text")).filter(
            ~col("text").isin(*NULL_VALUES)
        )
        types = _infer_types(cells, len(names))
        typed_columns = [
            PARSERS[dtype](column(name)).alias(name)
            for name, dtype in zip(names, types, strict=True)
        ]
        rows = write_output(
            as_columns(records, names, NULL_VALUES).select(*typed_columns),
            output,
            "rows.parquet",
        )
        write_csv(rows, f"{output}/rows.csv")

        column_stats = (
            cells.groupBy("position")
            .agg(count("*"), count_distinct(_parse_cell(types)))
            .collect()
        )
    counts = {position: stats for position, *stats in column_stats}
    row_count = rows.count()
    summary = [
        (folder, name, types[i], row_count, *counts.get(i, (0, 0)))
        for i, name in enumerate(names)
    ]
    return create_literal_table(spark, summary, _SUMMARY_SCHEMA)


def _infer_types(cells: DataFrame, num_columns: int) -> list[str]:
    """Infer each column's type. Columns with no values default to ``double``."""
    candidates = [
        when(bool_and(parse(col("text")).isNotNull()), dtype)
        for dtype, parse in PARSERS.items()
    ]
    inferred_types = dict(
        cells.groupBy("position").agg(coalesce(*candidates)).collect()
    )
    return [inferred_types.get(position, "double") for position in range(num_columns)]


def _parse_cell(types: Sequence[str]) -> Column:
    column_type = lit(list(types))[col("position")]
    return struct(
        *[
            when(column_type == dtype, parse(col("text")))
            for dtype, parse in PARSERS.items()
        ]
    )
