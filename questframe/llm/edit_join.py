"""An exact edit-distance self-join of lines by segment partitioning (Pass-Join; Li, Deng, Wang and Feng, 2011)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    col,
    collect_set,
    encode,
    explode,
    floor,
    greatest,
    least,
    lit,
    size,
    sort_array,
    when,
    xxhash64,
)

from questframe.llm.crowded_lines import (
    find_skewed_group_candidates,
    estimate_text_entries,
)
from questframe.llm.edit_distance import bounded_edit_distance
from questframe.operators.combining import SALT, Lookup, salt_frequent_keys
from questframe.scratch import ScratchSpace
from questframe.spatial.components import connected_components

# A bucket holds lines of a single length, whereas a skewed group spans several lengths.
_BUCKETS_PER_GROUP = 4
_BYTES_PER_CHARACTER = 4


def add_probe_buckets(lines: DataFrame, max_edits: int) -> DataFrame:
    """Add each ``line``'s ``length`` and the ``buckets`` it must probe in the segment index."""

    def hash_segment(length_diff: int, segment: int, shift: int) -> Column:
        length = col("length") - length_diff
        start, end = (
            floor(length * boundary / (max_edits + 1)) + shift
            for boundary in (segment, segment + 1)
        )
        substring = F.substring(
            "wide",
            start * _BYTES_PER_CHARACTER + 1,
            (end - start) * _BYTES_PER_CHARACTER,
        )
        return xxhash64(length, lit(segment), substring)

    # A fixed-width encoding allows slicing by offset without scanning the line.
    encoded = lines.withColumn("wide", encode("line", "UTF-32"))
    with_length = encoded.withColumn(
        "length", floor(F.length("wide") / _BYTES_PER_CHARACTER)
    )
    buckets = array(
        *[hash_segment(*probe) for probe in _select_probe_substrings(max_edits)]
    )
    return with_length.withColumn("buckets", buckets).drop("wide")


def find_earliest_neighbours(
    lines: DataFrame, max_edits: int, max_bucket_size: int, scratch: ScratchSpace
) -> DataFrame:
    """For each line within ``max_edits`` of an earlier one, return its ``place`` and the earliest match as ``original``.

    ``lines`` is a materialized table of distinct texts longer than ``max_edits``. It holds a unique ``line_id``, the
    ``line``, its unique corpus position ``place``, its number of ``copies``, and the columns added by
    :func:`add_probe_buckets`.

    At least one of a line's ``max_edits + 1`` segments appears unchanged in any neighbour. Segments are therefore
    indexed by length and segment number, and each line probes the index with the substrings that could match one. A
    probe matches at most ``max_bucket_size`` lines. Lines in larger buckets are handled by
    :func:`find_skewed_group_candidates`, so no matches are lost.
    """
    probes, entries = build_segment_join_sides(
        lines, max_edits, max_bucket_size, scratch
    )
    hits = probes.join(entries.hint("shuffle_hash"), "bucket").drop("bucket")
    hits = scratch.store(
        _deduplicate_pairs(hits.filter(~col("line_id").eqNullSafe(col("other_id")))),
        "hits",
    )

    candidates = hits.filter(col("other_id").isNotNull()).drop("full_bucket")
    candidate_lines = _get_candidate_lines(lines.drop("buckets"), hits, scratch)
    skewed_lines = candidate_lines.filter(size("full_buckets") > 0)
    if not skewed_lines.isEmpty():
        skewed_candidates = find_skewed_group_candidates(
            _assign_groups(skewed_lines, scratch),
            max_edits,
            _BUCKETS_PER_GROUP * max_bucket_size,
            scratch,
        )
        candidates = _deduplicate_pairs(candidates.union(skewed_candidates))
    return _verify_candidate_pairs(candidates, candidate_lines, max_edits)


def build_segment_join_sides(
    lines: DataFrame, max_edits: int, max_bucket_size: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the probe side (``line_id``, ``bucket``) and index side (``other_id``, ``bucket``) of the segment join.

    An oversized bucket is collapsed to one ``full_bucket`` entry with a null ``other_id``. Any bucket, oversized or
    not, may be probed by a large share of the lines, so hot buckets are salted. The salt is XORed into the bucket
    hash to keep the join key a single integer.
    """
    segments = [
        col("buckets")[_select_probe_substrings(max_edits).index((0, segment, 0))]
        for segment in range(max_edits + 1)
    ]
    index = lines.select(
        col("line_id").alias("other_id"), explode(array(*segments)).alias("bucket")
    )
    oversized_buckets = scratch.store(
        index.groupBy("bucket").count().filter(col("count") > max_bucket_size),
        "full_buckets",
    )
    flagged_index = Lookup(oversized_buckets, ["bucket"], stored=True).join(
        index, ["other_id"], keep_unmatched=True
    )
    placeholders = oversized_buckets.withColumn("full_bucket", col("bucket"))
    entries = (
        flagged_index.filter(col("count").isNull())
        .unionByName(placeholders, allowMissingColumns=True)
        .drop("count")
    )
    probes = lines.select("line_id", explode("buckets").alias("bucket"))
    salted_sides = salt_frequent_keys(probes, entries, ["bucket"], ["line_id"])
    return tuple(
        side.withColumn("bucket", col("bucket").bitwiseXOR(col(SALT))).drop(SALT)
        for side in salted_sides
    )


def _select_probe_substrings(max_edits: int) -> list[tuple[int, int, int]]:
    """List the probes as ``(length_diff, segment, shift)``, where the indexed line is shorter by ``length_diff``.

    There is always a matching segment preceded by no more edits than segments, and likewise for those that follow it.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs across shared segments and probe directions. Rows with a null ``other_id`` are kept."""
    lower_id = when(col("other_id").isNotNull(), least("line_id", "other_id"))
    return pairs.withColumns(
        {"line_id": greatest("line_id", "other_id"), "other_id": lower_id}
    ).distinct()


def _get_candidate_lines(
    lines: DataFrame, hits: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the lines that have a hit, each with the ``full_buckets`` it probed (only a few per line)."""
    hit_ids = hits.select(
        explode(array_compact(array("line_id", "other_id"))).alias("line_id"),
        "full_bucket",
    )
    buckets_by_line = scratch.store(
        hit_ids.groupBy("line_id").agg(
            collect_set("full_bucket").alias("full_buckets")
        ),
        "hit_lines",
    )
    candidate_lines = Lookup(
        buckets_by_line, ["line_id"], 1 + size("full_buckets"), stored=True
    ).join(lines, ["line_id"])
    return scratch.store(candidate_lines, "involved_lines")


def _assign_groups(skewed_lines: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Assign one ``group`` to lines connected by oversized buckets, which separates unrelated templates up front."""
    lines = skewed_lines.withColumn("node", array_min("full_buckets"))
    bucket_sets = lines.select(
        "node", sort_array("full_buckets").alias("full_buckets")
    ).distinct()
    edges = bucket_sets.select(
        col("node").alias("a"), explode("full_buckets").alias("b")
    )
    groups = scratch.store(
        connected_components(edges, edges_per_task=0).toDF("node", "group"), "groups"
    )
    return Lookup(groups, ["node"], stored=True).join(lines, ["line_id"])


def _verify_candidate_pairs(
    pairs: DataFrame, lines: DataFrame, max_edits: int
) -> DataFrame:
    text_lookup = Lookup(
        lines.select("line_id", "line", "place"),
        ["line_id"],
        estimate_text_entries("line"),
        stored=True,
    )
    with_other_text = text_lookup.join(pairs, ["other_id"]).select(
        col("other_id").alias("line_id"),
        col("line").alias("other"),
        col("place").alias("other_place"),
    )
    is_within_distance = bounded_edit_distance(
        col("line"), col("other"), max_edits
    ).isNotNull()
    position_columns = ("place", "other_place")
    matches = text_lookup.join(with_other_text, ["other_place"]).filter(
        is_within_distance
    )
    return matches.groupBy(greatest(*position_columns).alias("place")).agg(
        F.min(least(*position_columns)).alias("original")
    )
