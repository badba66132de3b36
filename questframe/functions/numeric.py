"""Numeric expressions for missing values, strict parsing, binning and deterministic random numbers."""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    least,
    lit,
    regexp_extract,
    rint,
    shiftrightunsigned,
    trim,
    try_divide,
    when,
    xxhash64,
)

# Spark's cast also accepts "12d", "NaN" and hexadecimal, so strings are validated against these patterns first.
DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
INTEGER_PATTERN = r"\A([+-]?[0-9]++)(\.0*+)?\z"


def finite_or_null(value: Column) -> Column:
    """Cast ``value`` to double, replacing NaN and infinities with null."""
    number = value.cast("double")
    return when(F.abs(number) < math.inf, number)


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, ignoring surrounding spaces. Return null if invalid."""
    trimmed = trim(text)
    return when(
        trimmed.rlike(DECIMAL_PATTERN), finite_or_null(trimmed.try_cast("double"))
    )


def parse_whole_number(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer, also accepting forms like ``20.0`` or ``2e1``. Return null if invalid."""
    digits = regexp_extract(trim(text), INTEGER_PATTERN, 1)
    number = parse_number(text)
    # Cast plain digits directly to bigint, because a double is only exact up to 2^53.
    return when(digits != "", digits.try_cast("bigint")).when(
        number == rint(number), number.try_cast("bigint")
    )


def parse_integer(text: Column) -> Column:
    """Parse plain digits with an optional sign as a 64-bit integer. Return null if invalid."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def parse_flag(text: Column) -> Column:
    """Parse the number 1 as true and 0 as false. Return null for anything else."""
    number = parse_number(text)
    return when(number.isin(0.0, 1.0), number == 1.0)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide ``numerator`` by ``denominator``, returning 0 when the denominator is 0."""
    return when(denominator == 0, 0.0).otherwise(numerator / denominator)


def pair_count(size: Column) -> Column:
    """Count the unordered pairs among ``size`` items, as a decimal: bigint overflows at about four billion items."""
    n = size.cast("decimal(15,0)")
    return (n * (n - 1) / 2).cast("decimal(28,0)")


def sum_columns(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given expressions."""
    return reduce(operator.add, terms)


def evaluate_polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    """Evaluate a polynomial at ``x`` using Horner's method, with coefficients ordered highest power first."""
    return reduce(
        lambda acc, coefficient: acc * x + coefficient,
        coefficients[1:],
        lit(coefficients[0]),
    )


def widen_degenerate_range(low: Column, high: Column) -> tuple[Column, Column]:
    """Return the range bounds, padded by 0.5 on each side if they are equal so that the range can be binned."""
    margin = when(low == high, 0.5).otherwise(0.0)
    return low - margin, high + margin


def equal_width_bin(value: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the zero-based bin index of ``value``. The last bin includes ``high``."""
    return least(
        floor(try_divide(num_bins * (value - low), high - low)), lit(num_bins - 1)
    ).cast("int")


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """Return a pseudo-random 64-bit hash of the seed and keys, independent of partitioning and task retries."""
    return xxhash64(lit(seed), *keys)


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a deterministic pseudo-random double in [0, 1)."""
    return shiftrightunsigned(seeded_hash(seed, *keys), 11) / float(2**53)
