"""Order-dependent operators that stay parallel on skewed data.

A plain window sorts each group in a single task. Here the rows are first range-partitioned into *slices*,
contiguous ranges of the sort order of about equal size. Windows run within a slice, and a small table with
one row per group and slice supplies the contribution of the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    floor,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from questframe.functions.columns import column
from questframe.functions.numeric import seeded_uniform
from questframe.operators.combining import lookup_join
from questframe.scratch import checkpoint
from questframe.session import compute_partition_count

SLICE = "_slice"
DRAW = "_draw"
_PART = "_part"


def drop_copies(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate by ``id_column``, keeping an arbitrary row for each id."""
    return df.dropDuplicates([id_column])


def drop_sparse_duplicates(
    df: DataFrame, id_column: str, filter_bits: int = 26
) -> DataFrame:
    """Like :func:`drop_copies`, for wide rows with few duplicates: only candidate duplicates are shuffled.

    An id-only scan marks duplicate ids in a bitmap of ``2**filter_bits`` bits, which bounds the broadcast size.
    """
    id_hash = xxhash64(id_column)
    word_index = shiftrightunsigned(id_hash, 70 - filter_bits).alias("_word")
    bit_index = id_hash.bitwiseAND(63).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    duplicate_ids = (
        df.groupBy(id_column).agg(F.count("*").alias("_rows")).filter(col("_rows") > 1)
    )
    bitmap = duplicate_ids.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    joined = df.select("*", word_index).join(broadcast(bitmap), "_word", "left")
    is_candidate = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return (
        joined.filter(~is_candidate)
        .unionByName(drop_copies(joined.filter(is_candidate), id_column))
        .drop("_word", "_bits")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``version`` for each key, using partial aggregation before the shuffle."""
    value_columns = [column(name) for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*version)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*")


def top_n_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    count: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``count`` rows overall or per group, with a 1-based row number in ``place``.

    Spark applies limits of up to 1,000 within each task before the shuffle, so no group is fully sorted.
    """
    if not keys:
        df = df.orderBy(*order_by).limit(count)
    ranked = df.withColumn(
        "place", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col("place") <= count)


def slice_by_range(
    df: DataFrame, order_by: Sequence[str], line: str | None = None
) -> DataFrame:
    """Range-partition ``df`` into slices by ``order_by``. ``line`` optionally names a column of consecutive ids per slice.

    Range boundaries are sampled, so the result is checkpointed: every consumer, and every retry after
    an executor failure, must see the same boundaries.
    """
    partitioned = df.repartitionByRange(*order_by)
    if line:
        partitioned = partitioned.sortWithinPartitions(*order_by).withColumn(
            line, monotonically_increasing_id()
        )
    return checkpoint(partitioned.withColumn(SLICE, spark_partition_id()))


def slice_randomly(df: DataFrame, id_column: str, seed: int) -> DataFrame:
    """Assign each id a deterministic random value in ``DRAW`` and bucket it into slices, without a shuffle."""
    randomized = df.withColumn(DRAW, seeded_uniform(seed, id_column))
    return randomized.withColumn(
        SLICE, floor(col(DRAW) * 4 * compute_partition_count(df.sparkSession))
    )


def with_running_total(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    before: str = "before",
    total: str = "total",
    totals_from: DataFrame | None = None,
) -> DataFrame:
    """Add the sum of ``weight`` over the group's preceding rows as ``before`` and over the whole group as ``total``.

    ``sliced_df`` must be sliced by ``order_by``, or by ``keys`` and then ``order_by``. ``totals_from`` can
    supply the same rows in a form that is cheaper to aggregate.
    """
    offsets = _offsets(
        sliced_df if totals_from is None else totals_from, keys, weight, total
    )
    slice_window = (
        Window.partitionBy(_PART)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced_df.select("*", _part(keys))
        .join(offsets, _PART)
        .withColumn(before, col("_offset") + F.sum(weight).over(slice_window) - weight)
        .drop(_PART, "_offset")
    )


def with_row_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    position: str = "position",
    size: str = "group_size",
) -> DataFrame:
    """Add each row's 0-based position in its group and the group size. ``order_by`` should have no ties."""
    sliced_df = slice_by_range(df, [*keys, *order_by], line=position)
    offsets = _offsets(
        sliced_df, keys, lit(1), size, F.min(position).alias("_first_line")
    )
    joined = lookup_join(
        sliced_df.select("*", _part(keys)), offsets, [_PART], [position]
    )
    numbered = joined.withColumn(
        position, col(position) - col("_first_line") + col("_offset")
    )
    return numbered.drop(SLICE, _PART, "_first_line", "_offset")


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    lag_column: str,
) -> DataFrame:
    """Add the previous row's ``value``, by ``order_by``, as ``lag_column``. It is null in each group's first row."""
    sliced_df = slice_by_range(df, [*keys, *order_by])
    group_window = Window.partitionBy(*keys or [lit(0)]).orderBy(SLICE)
    boundary_values = (
        sliced_df.groupBy(SLICE, *keys)
        .agg(max_by(value, struct(*order_by)).alias("_last"))
        .select(_part(keys), lag("_last").over(group_window).alias("_carried"))
        .filter(col("_carried").isNotNull())
    )
    slice_window = Window.partitionBy(_PART).orderBy(*order_by)
    lag_value = when(row_number().over(slice_window) == 1, col("_carried")).otherwise(
        lag(value).over(slice_window)
    )
    # Safe to broadcast: at most one group spans each slice boundary, so there are fewer rows than slices.
    joined = sliced_df.select("*", _part(keys)).join(
        broadcast(boundary_values), _PART, "left"
    )
    return joined.withColumn(lag_column, lag_value).drop(SLICE, _PART, "_carried")


def _offsets(
    sliced_df: DataFrame,
    keys: Sequence[str],
    weight: Column,
    total: str,
    *aggregates: Column
) -> DataFrame:
    """Per group and slice, sum the group's weight over preceding slices as ``_offset`` and all slices as ``total``."""
    group_window = Window.partitionBy(*keys or [lit(0)])
    cumulative_window = group_window.orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slice_totals = sliced_df.groupBy(SLICE, *keys).agg(
        F.sum(weight).alias("_weight"), *aggregates
    )
    return slice_totals.select(
        "*",
        _part(keys),
        (F.sum("_weight").over(cumulative_window) - col("_weight")).alias("_offset"),
        F.sum("_weight").over(group_window).alias(total),
    ).drop(SLICE, *keys, "_weight")


def _part(keys: Sequence[str]) -> Column:
    """Build a composite key from the slice and group keys. Using a struct makes joins on it null-safe."""
    return struct(SLICE, *keys).alias(_PART)
