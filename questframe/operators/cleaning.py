"""Operators that drop, fill and convert rows and columns. None of them triggers a shuffle."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnan, lit
from pyspark.sql.types import DoubleType, FloatType

from questframe.functions.columns import column
from questframe.functions.numeric import (
    finite_or_null,
    parse_flag,
    parse_number,
    parse_whole_number,
)
from questframe.functions.temporal import parse_date, parse_instant

TEXT_PARSERS = {
    "string": lambda text: text,
    "double": parse_number,
    "bigint": parse_whole_number,
    "boolean": parse_flag,
    "date": parse_date,
    "timestamp": parse_instant,
}


def is_missing(df: DataFrame, name: str) -> Column:
    """Return whether a column of ``df`` is null or NaN. Strings such as ``'NaN'`` do not count as missing."""
    value = column(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return value.isNull() | isnan(value)
    return value.isNull()


def any_missing(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return whether a row has a missing value in any of ``columns`` (default: all)."""
    return reduce(
        operator.or_, (is_missing(df, name) for name in columns or df.columns)
    )


def drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a missing value in any of ``columns`` (default: all)."""
    return df.filter(~any_missing(df, columns))


def keep_finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows in which all ``columns`` are finite, and cast those columns to double."""
    all_finite = reduce(
        operator.and_, (finite_or_null(column(name)).isNotNull() for name in columns)
    )
    return df.filter(all_finite).withColumns(
        {name: column(name).cast("double") for name in columns}
    )


def drop_columns_containing(df: DataFrame, substring: str) -> DataFrame:
    """Drop columns whose name contains ``substring``, ignoring case."""
    return df.drop(*[name for name in df.columns if substring.lower() in name.lower()])


def fill_constant(
    df: DataFrame, columns: Sequence[str], value: float = 0.0
) -> DataFrame:
    """Replace null, NaN and infinite values in ``columns`` with ``value``."""
    return df.withColumns(
        {name: coalesce(finite_or_null(column(name)), lit(value)) for name in columns}
    )


def convert_text(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse string columns into the given types. Unparseable values become null and their rows are kept."""
    return df.withColumns(
        {name: TEXT_PARSERS[dtype](column(name)) for name, dtype in types.items()}
    )
