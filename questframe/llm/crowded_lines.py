"""Generate edit-distance candidate pairs for lines in oversized segment buckets, without an all-pairs comparison.

Templates and near-duplicates can put any number of distinct lines into one bucket. Such a group is partitioned
recursively. Each pass strips the group's common prefix, selects one member as the *pivot* and splits it into segments
at word boundaries. Every member is then assigned to the subgroup of the segment where it first differs from the pivot,
keeping only its remaining suffix. Members that differ at the first character are partitioned by that character.

If two neighbours land in different subgroups, their first edit is at the earlier mismatch (Cole, Gottlieb and
Lewenstein, 2004). A member is therefore also added to the subgroups it can reach by applying edits to match the pivot.
Replacing a word exceeds the edit budget, so most near-duplicates end up in only one or a few subgroups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_union,
    col,
    concat,
    count_if,
    flatten,
    floor,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    min_by,
    octet_length,
    sequence,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from questframe.llm.edit_distance import bounded_edit_distance, common_prefix_length
from questframe.llm.expressions import bind, record
from questframe.operators.combining import Lookup, union_by_name
from questframe.scratch import ScratchSpace

# Placeholder for a substitution whose cost is split between two members. It never occurs in a line.
_WILDCARD = "\n"
# Costs are measured in half edits.
_SHARED_EDIT, _OWN_EDIT = 1, 2
# Characters consumed from (member, pivot) by a deletion, an insertion and a substitution.
_EDIT_STEPS = ((1, 0), (0, 1), (1, 1))
_BYTES_PER_ENTRY = 32


def estimate_text_entries(column_name: str) -> Column:
    """Estimate a text column's size in :class:`Lookup` entries, so that the broadcast is bounded in bytes."""
    return 1 + floor(octet_length(column_name) / _BYTES_PER_ENTRY)


def find_skewed_group_candidates(
    lines: DataFrame, max_edits: int, max_group_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return candidate pairs ``(line_id, other_id)`` that include each line's earliest neighbour in its ``group``.

    Groups are split until each member is compared with at most ``max_group_size`` others. As in quicksort, the
    expected number of passes is logarithmic in the size of the largest group.
    """
    initial_costs = {"edits": lit(0), "cost": lit(0)}
    members = lines.select(
        "line_id", "place", "copies", "group", col("line").alias("rest")
    ).withColumns(initial_costs)
    # If a pair has an edit left, at least one of its members has used less than half of the edit budget.
    is_low_cost = col("cost") < max_edits
    passes, finalized = [], []
    while (
        pivots := _select_pivots(members, is_low_cost, max_group_size, scratch)
    ).size:
        with_pivots = pivots.join(members, ["line_id"], keep_unmatched=True)
        finalized.append(
            with_pivots.filter(col("pivot").isNull()).drop("pivot", "shared")
        )
        passes.append(
            scratch.store(
                _split_groups(with_pivots.filter(col("pivot").isNotNull()), max_edits),
                "subgroups",
            )
        )
        members = passes[-1].filter(col("group").isNotNull()).drop("digest")

    pairs = _find_pairs_within_groups(
        union_by_name([*finalized, members]), is_low_cost, max_edits, scratch
    )
    return (
        pairs.union(
            _find_earliest_exact_match(union_by_name(passes), max_edits, scratch)
        )
        if passes
        else pairs
    )


def _select_pivots(
    members: DataFrame, is_low_cost: Column, max_group_size: int, scratch: ScratchSpace
) -> Lookup:
    """Select a ``pivot`` for each oversized group and compute the group's common prefix length, ``shared``.

    Frequent lines are preferred because near-duplicates are closest to their most common variant.
    """
    priority = struct(~is_low_cost, -col("copies"), xxhash64("rest", "group"))
    groups = members.groupBy("group").agg(
        count_if(is_low_cost).alias("size"),
        min_by("rest", priority).alias("pivot"),
        F.min("rest").alias("first"),
        F.max("rest").alias("last"),
    )
    prefix_length = common_prefix_length(col("first"), col("last")).alias("shared")
    oversized = scratch.store(
        groups.filter(col("size") > max_group_size).select(
            "group", "pivot", prefix_length
        ),
        "pivots",
    )
    return Lookup(oversized, ["group"], estimate_text_entries("pivot"), stored=True)


def _split_groups(members: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per member and subgroup, with a text ``digest``. Rows with no edits left drop the text itself."""
    stripped = members.withColumns(
        {name: substr(name, col("shared") + 1) for name in ("rest", "pivot")}
    )
    variants = concat(_align_to_pivot(max_edits), _leading_substitution_alignment())
    exploded = stripped.select("line_id", "place", "copies", "group", inline(variants))
    is_active = (col("edits") < max_edits) & (col("text") != "")
    return exploded.select(
        "line_id",
        "place",
        "copies",
        xxhash64("group", "text").alias("digest"),
        when(is_active, xxhash64("opening", "group")).alias("group"),
        when(is_active, substr("text", length("opening") + 1)).alias("rest"),
        "edits",
        "cost",
    )


def _align_to_pivot(max_edits: int) -> Column:
    """Return the unedited member plus each variant that reaches another subgroup by editing towards the pivot.

    An alignment replaces the member's first ``own`` characters with the pivot's first ``at`` characters. Alignments
    that stay in the same subgroup are omitted, because the search within that subgroup covers them.
    """
    suffix, pivot = col("rest"), col("pivot")

    def extend_match(alignment: Column) -> Column:
        def advance(match_length: Column) -> Column:
            member_pos = alignment["own"] + match_length
            pivot_pos = alignment["at"] + match_length
            prefix = when(
                pivot_pos == 0, substring(suffix, member_pos + 1, 1)
            ).otherwise(left(pivot, _find_segment_start(pivot, pivot_pos)))
            drift = when(match_length == 0, alignment["drift"]).otherwise(0)
            advanced = (
                alignment.withField("own", member_pos)
                .withField("at", pivot_pos)
                .withField("drift", drift)
            )
            return advanced.withField("opening", prefix).withField(
                "is_new", ~prefix.eqNullSafe(alignment["opening"])
            )

        next_char_matches = substring(suffix, alignment["own"] + 1, 1) == substring(
            pivot, alignment["at"] + 1, 1
        )
        remaining = record(
            own=substr(suffix, alignment["own"] + 1),
            pivots=substr(pivot, alignment["at"] + 1),
        )
        match_length = bind(
            remaining, lambda texts: common_prefix_length(texts["own"], texts["pivots"])
        )
        return bind(when(next_char_matches, match_length).otherwise(0), advance)

    def enumerate_edits(alignment: Column) -> Column:
        def apply_edit(member_step: int, pivot_step: int) -> Column:
            in_bounds = (alignment["own"] + member_step <= length(suffix)) & (
                alignment["at"] + pivot_step <= length(pivot)
            )
            # Adjacent edits can be reordered to put substitutions first, so a deletion or insertion is only ever
            # followed by another edit of the same type.
            is_allowed = (
                (alignment["edits"] < max_edits)
                & alignment["drift"].isin(0, member_step - pivot_step)
                & in_bounds
            )
            edits_and_cost = alignment["edits"] + 1, alignment["cost"] + _OWN_EDIT
            return when(
                is_allowed,
                _make_alignment(
                    alignment["own"] + member_step,
                    alignment["at"] + pivot_step,
                    member_step - pivot_step,
                    alignment["opening"],
                    *edits_and_cost,
                ),
            )

        return array_compact(array(*[apply_edit(*steps) for steps in _EDIT_STEPS]))

    def expand_frontier(alignments: Column, edit_count: Column) -> Column:
        frontier = F.filter(
            alignments, lambda alignment: alignment["edits"] == edit_count
        )
        return array_union(
            alignments,
            transform(flatten(transform(frontier, enumerate_edits)), extend_match),
        )

    def to_variant(alignment: Column) -> Column:
        text = concat(
            left(pivot, alignment["at"]), substr(suffix, alignment["own"] + 1)
        )
        return record(
            text=text,
            opening=alignment["opening"],
            edits=alignment["edits"],
            cost=alignment["cost"],
        )

    initial = _make_alignment(
        lit(0), lit(0), 0, lit(None).cast("string"), col("edits"), col("cost")
    )
    alignments = aggregate(
        sequence("edits", lit(max_edits - 1)),
        transform(array(initial), extend_match),
        expand_frontier,
    )
    return array_distinct(
        transform(
            F.filter(alignments, lambda alignment: alignment["is_new"]), to_variant
        )
    )


def _make_alignment(
    member_pos: Column,
    pivot_pos: Column,
    drift: int,
    prefix: Column,
    edits: Column,
    cost: Column,
) -> Column:
    return record(
        own=member_pos,
        at=pivot_pos,
        drift=lit(drift),
        opening=prefix,
        edits=edits,
        cost=cost,
    )


def _leading_substitution_alignment() -> Column:
    """Return a wildcard variant so members that differ from the pivot at the first character can match by substitution."""
    first_char = left("rest", lit(1))
    variant = record(
        text=concat(lit(_WILDCARD), substr("rest", lit(2))),
        opening=lit(_WILDCARD),
        edits=col("edits") + 1,
        cost=col("cost") + _SHARED_EDIT,
    )
    return array_compact(array(when(~col("pivot").startswith(first_char), variant)))


def _find_segment_start(pivot: Column, position: Column) -> Column:
    """Return the last word start or power-of-two offset up to ``position``. The latter splits text without spaces."""
    word_start = position - length(substring_index(left(pivot, position), " ", -1))
    return greatest(word_start, F.pow(2, length(F.bin(position)) - 1).cast("int"))


def _find_pairs_within_groups(
    members: DataFrame, is_low_cost: Column, max_edits: int, scratch: ScratchSpace
) -> DataFrame:
    """Self-join each finalized group, keeping pairs whose suffixes are within their remaining edit budget."""
    members = scratch.store(
        members.select("group", "line_id", "cost", "rest"), "settled"
    )
    others = members.filter(is_low_cost).toDF(
        "group", "other_id", "other_cost", "other_rest"
    )
    pairs = Lookup(
        others, ["group"], estimate_text_entries("other_rest"), stored=True
    ).join(members, ["line_id"])
    is_canonical_order = (col("other_cost") < col("cost")) | (
        col("other_cost") == col("cost")
    ) & (col("other_id") < col("line_id"))
    edits_left = max_edits - (col("cost") + col("other_cost")) / _OWN_EDIT
    distance = when(
        is_canonical_order & (edits_left >= 1),
        bounded_edit_distance(col("rest"), col("other_rest"), max_edits),
    )
    return pairs.filter(
        (col("line_id") != col("other_id")) & (distance <= edits_left)
    ).select("line_id", "other_id")


def _find_earliest_exact_match(
    variants: DataFrame, max_edits: int, scratch: ScratchSpace
) -> DataFrame:
    """Pair each variant with the earliest line that produces the same text at a combined cost within the edit budget."""
    budget = _OWN_EDIT * max_edits
    sort_key = struct("place", "line_id")
    earliest_by_cost = [
        F.min(when(col("cost") <= budget - cost, sort_key))["line_id"]
        for cost in range(budget + 1)
    ]
    has_multiple_lines = (F.min("line_id") < F.max("line_id")).alias("shared")
    shared_digests = (
        variants.groupBy("digest")
        .agg(array(*earliest_by_cost).alias("earliest"), has_multiple_lines)
        .filter("shared")
        .drop("shared")
    )
    digest_lookup = Lookup(
        scratch.store(shared_digests, "meetings"), ["digest"], stored=True
    )
    matches = digest_lookup.join(
        variants.select("digest", "line_id", "cost"), ["line_id"]
    )
    pairs = matches.select("line_id", get("earliest", "cost").alias("other_id"))
    return pairs.filter(col("line_id") != col("other_id"))
