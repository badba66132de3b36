"""Unions and joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from questframe.functions.columns import column
from questframe.functions.numeric import seeded_uniform
from questframe.scratch import checkpoint, count_rows

SALT = "_salt"
BROADCAST_ENTRIES = 500_000
ROWS_PER_SALT = 2_000_000
# Maximum number of hot keys to salt. Any key beyond this limit holds at most 1/10,000 of the rows.
SALTED_KEYS = 10_000
_PROBES_PER_SALT = 200


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_distinct(dfs: Iterable[DataFrame]) -> DataFrame:
    """Apply :func:`union_by_name` and deduplicate the rows."""
    return union_by_name(dfs).distinct()


def merge(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames, keeping all columns. Overlapping non-key columns get the suffixes ``_x`` and ``_y``."""
    overlapping = (set(left.columns) & set(right.columns)) - set(on)
    left = left.withColumnsRenamed({name: f"{name}_x" for name in overlapping})
    right = right.withColumnsRenamed({name: f"{name}_y" for name in overlapping})
    return left.join(right, list(on), how)


def align_columns(
    dfs: Iterable[DataFrame], on: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join DataFrames that each have one row per join key into one wide DataFrame."""
    return reduce(lambda left, right: left.join(right, list(on), how), dfs)


class Lookup:
    """A lookup table with few rows per key, prepared for joins in which the other side may be skewed.

    The table's size is computed up front as the sum of ``entries`` over its rows (default 1; pass the length of
    nested arrays). A small table is broadcast. Otherwise the other side's hot keys are salted, and only their lookup
    rows are replicated. The table is checkpointed unless ``stored`` indicates that it is already materialised.
    """

    def __init__(
        self,
        table: DataFrame,
        on: Sequence[str],
        entries: Column | None = None,
        stored: bool = False,
    ) -> None:
        self._table = table if stored else checkpoint(table)
        self.size = count_rows(self._table, entries)
        self._on = list(on)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast, which avoids shuffling the other side."""
        return self.size <= BROADCAST_ENTRIES

    def join(
        self, rows: DataFrame, spread_by: Sequence[str], keep_unmatched: bool = False
    ) -> DataFrame:
        """Join the lookup table to ``rows``. Hot keys are salted with a hash of the ``spread_by`` columns."""
        how = "left" if keep_unmatched else "inner"
        columns = [
            column(name)
            for name in (*rows.columns, *self._table.drop(*self._on).columns)
        ]
        if self.is_small:
            return rows.join(broadcast(self._table), self._on, how).select(*columns)
        salted_rows, replicated_table = salt_frequent_keys(
            rows, self._table, self._on, spread_by
        )
        return salted_rows.join(
            replicated_table.hint("merge"), [*self._on, SALT], how
        ).select(*columns)


def salt_frequent_keys(
    rows: DataFrame, table: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a join with an extra ``SALT`` join key that splits up the hot keys in ``rows``.

    A hot key's rows are salted by a hash of ``spread_by``, and its few rows in ``table`` are replicated for each salt.
    """
    # Sampled counts are enough to choose the number of salts, and avoid shuffling every key just to count it.
    fraction = min(1.0, _PROBES_PER_SALT / ROWS_PER_SALT)
    sampled = rows.filter(seeded_uniform(0, *spread_by) < fraction)
    counts = sampled.groupBy(*on).agg(
        ceil(count("*") / (fraction * ROWS_PER_SALT)).alias("_salts")
    )
    hot_keys = broadcast(
        checkpoint(
            counts.filter(col("_salts") > 1).orderBy(desc("_salts")).limit(SALTED_KEYS)
        )
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, list(on), "left").withColumn(SALT, salt).drop("_salts")

    salted_rows = add_salt(rows, pmod(xxhash64(*spread_by), num_salts))
    return salted_rows, add_salt(table, explode(sequence(lit(0), num_salts - 1)))


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    keep_unmatched: bool = False,
    entries: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` using a single-use :class:`Lookup`."""
    return Lookup(table, on, entries).join(rows, spread_by, keep_unmatched)
