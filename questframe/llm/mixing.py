"""Mixing sources to target weights by upsampling and downsampling documents. No Python runs on the executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from questframe.functions.columns import column
from questframe.functions.numeric import finite_or_null, ratio_or_zero, seeded_uniform
from questframe.llm.corpus import ROW_COLUMN, restore_original_rows
from questframe.operators.combining import Lookup
from questframe.operators.ordering import SLICE, slice_by_range, with_running_total

# The source name is wrapped in a struct to make the join key null-safe.
_SOURCE_KEY_COLUMN = "source_key"


def word_count(text: Column) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Returns 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"\S+"))).cast("bigint")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    share: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
    sampling_keys: Sequence[str] = ("doc_id",),
    source_column: str = "source",
    keep_unused: bool = False,
) -> DataFrame:
    """Resample ``docs`` so that each source's token count, measured by ``size``, is proportional to its weight.

    ``weights`` has the columns ``source`` and ``weight``. The token budget is ``share`` of all tokens, allocated by
    weight. Each ``target`` is capped at ``max_rate`` times the ``source_size``, and any shortfall is redistributed to
    the other sources by weight. A row is emitted ``floor(rate)`` times, plus once more with probability equal to the
    fractional part of the rate. Sampling uses a hash of ``seed`` and the ``sampling_keys`` columns, so it is
    deterministic across reruns and task retries, and increasing a rate only adds rows. Adds the columns
    ``source_size``, ``target``, ``rate``, ``copies`` (the row's number of copies) and ``copy`` (a 1-based index). With
    ``keep_unused``, a row that is not sampled appears once, as copy 0.

    A null source is treated as a regular source. A null or negative size counts as 0. A source has rate 0 if it has no
    tokens or if its weight is missing, null, negative or non-finite. Multiple weights for a source are summed. Rows are
    not deduplicated, and rows with equal ``sampling_keys``, including nulls, get the same random value. Text length
    only matters through ``size``. Added columns overwrite existing columns of the same name. Empty input produces
    empty output.
    """
    if share < 0 or not 0 < max_rate < 2**31:
        raise ValueError(
            "share must not be negative, and max_rate must be positive and fit an integer."
        )
    keyed_docs = docs.select(
        _source_key(source_column),
        greatest(size.cast("bigint"), lit(0)).alias("size"),
        seeded_uniform(seed, *map(column, sampling_keys)).alias("draw"),
        struct("*").alias(ROW_COLUMN),
    )
    source_sizes = keyed_docs.groupBy(_SOURCE_KEY_COLUMN).agg(
        F.sum("size").alias("source_size")
    )
    weight = F.sum(greatest(finite_or_null(col("weight")), lit(0.0))).alias("weight")
    sources = source_sizes.join(
        weights.groupBy(_source_key("source")).agg(weight), _SOURCE_KEY_COLUMN, "left"
    ).fillna({"weight": 0.0})
    rates = Lookup(
        _add_sampling_rates(sources, share, max_rate), [_SOURCE_KEY_COLUMN], stored=True
    )

    base_copies = floor("rate")
    copies = (base_copies + (col("draw") < col("rate") - base_copies).cast("int")).cast(
        "int"
    )
    copy_indices = when(col("copies") > 0, sequence(lit(1), "copies")).when(
        lit(keep_unused), lit([0])
    )
    sampled = (
        rates.join(keyed_docs, ["draw"])
        .withColumn("copies", copies)
        .withColumn("copy", explode(copy_indices))
    )
    return restore_original_rows(
        sampled,
        {
            name: col(name)
            for name in ("source_size", "target", "rate", "copies", "copy")
        },
    )


def _add_sampling_rates(sources: DataFrame, share: float, max_rate: float) -> DataFrame:
    """Return each source's ``source_size``, ``target`` and ``rate``. Scales to any number of sources.

    This is a water-filling allocation: each target is the minimum of the source's capacity and its weight times a
    common level. Sources are sorted by the level at which they reach capacity. For each source, assuming that all
    preceding sources are at capacity gives a lower bound on the level. The true level is the maximum of these bounds,
    so no iterative redistribution is needed.
    """
    size = col("source_size")
    weight = col("weight")
    ordered = slice_by_range(
        sources.withColumn("lasts", try_divide(size, weight)),
        ["lasts", _SOURCE_KEY_COLUMN],
    )
    sort_keys = ["lasts", _SOURCE_KEY_COLUMN]
    eligible_size = when(weight > 0, size).otherwise(0)
    totals = with_running_total(
        ordered, [], sort_keys, eligible_size, "size_before", "all_sizes"
    )
    totals = with_running_total(
        totals,
        [],
        sort_keys,
        weight,
        "weight_before",
        "all_weights",
        totals_from=ordered,
    )
    budget = share * (ordered.agg(F.sum(size)).first()[0] or 0)
    remaining_weight = greatest(col("all_weights") - col("weight_before"), weight)
    lower_bound = when(
        weight > 0, (budget - max_rate * col("size_before")) / remaining_weight
    )
    level = totals.agg(F.max(lower_bound)).first()[0] or 0.0

    target = least(level * weight, float(max_rate) * size)
    rate = least(ratio_or_zero(level * weight, size), lit(float(max_rate)))
    return ordered.drop(SLICE).select(
        _SOURCE_KEY_COLUMN, size, target.alias("target"), rate.alias("rate")
    )


def _source_key(name: str) -> Column:
    return struct(column(name).cast("string").alias("name")).alias(_SOURCE_KEY_COLUMN)
