"""Hard negative mining: find rows with a different label that score nearly as high as one of an anchor's positives."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from questframe.functions.columns import column
from questframe.functions.numeric import finite_or_null
from questframe.llm.expressions import record
from questframe.llm.shared_lists import (
    HIGHEST,
    LOWEST,
    RangeQueries,
    VectorBatch,
    spherical_kmeans,
    search_clusters,
)
from questframe.operators.ordering import top_n_rows
from questframe.scratch import ScratchSpace, materialize
from questframe.session import compute_partition_count

_VECTOR_COLUMNS = ["id", "label", "vector"]
_TILE_KEYS = ["anchor_block", "candidate_block"]
_HITS_SCHEMA = "anchor_id bigint, search int, id bigint, score bigint"
_MIN_ROWS_PER_TASK = 2048


@dataclass(frozen=True)
class TilingConfig:
    """Partitioning settings for the search. They do not affect the result.

    Each task processes one anchor block and one candidate block, with about ``anchor_components`` and
    ``candidate_components`` vector components respectively. The anchors in a block are grouped into clusters with an
    average size of ``anchors_per_cluster``.
    """

    anchor_components: int = 2_000_000
    candidate_components: int = 8_000_000
    anchors_per_cluster: int = 64


def quantise(vector: Column, scale: float) -> Column:
    """Multiply each component by ``scale`` and floor it to an integer. Null and non-finite components become null."""
    return transform(vector, lambda component: floor(scale * finite_or_null(component)))


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    tiling: TilingConfig = TilingConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """For each of an anchor's top ``positives``, return the top ``negatives`` in the ``percent`` range of its score.

    Vectors must contain integers, e.g. from :func:`quantise`. A row's score is its exact inner product with the anchor.
    Rows are ranked by descending score, with ties broken by ascending id. Positives are the other rows with the
    anchor's label, and negatives are rows with a different label. The output columns are ``anchor_id``,
    ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and ``negative_score``. The search is
    exact: it only prunes rows that provably cannot be in the result.

    Rows with a null id, label, vector or component are dropped, as are vectors with a norm of 2**31 or more, whose
    scores could overflow. Short and empty vectors are zero-padded. Rows are deduplicated by id, keeping the smallest
    label and vector. An anchor with too few positives or negatives gets all that are available, and a positive with a
    score below 0 gets no negatives. Other columns are ignored, and empty input produces empty output.
    """
    if min(positives, negatives) < 1 or not 0 <= percent[0] <= percent[1]:
        raise ValueError(
            "Ask for at least one positive and negative, and for ascending percentages from 0."
        )
    with ScratchSpace(df.sparkSession) as scratch:
        vectors = scratch.store(
            _select_valid_vectors(
                df, is_anchor, id_column, vector_column, label_column
            ),
            "vectors",
        )
        grid = _BlockGrid(vectors, tiling)
        anchors = scratch.store(grid.clustered_anchors(), "anchors")

        full_range = array(record(low=lit(LOWEST + 1), high=lit(HIGHEST)))
        positive_hits = grid.search(
            anchors.withColumn("bands", full_range), same_label=True, count=positives
        )
        positive_hits = scratch.store(
            positive_hits.select("anchor_id", "place", "id", "score"), "positives"
        )

        band = record(place=col("place"), low=-_percent_of(-col("score"), percent[0]))
        band = band.withField("high", _percent_of(col("score"), percent[1]))
        bands = positive_hits.groupBy(col("anchor_id").alias("id")).agg(
            sort_array(collect_list(band)).alias("bands")
        )
        negative_hits = grid.search(
            anchors.join(bands, "id"), same_label=False, count=negatives
        )

        pairs = positive_hits.toDF(
            "anchor_id", "search", "positive_id", "positive_score"
        ).join(negative_hits, ["anchor_id", "search"])
        renamed = pairs.withColumnsRenamed(
            {"place": "rank", "id": "negative_id", "score": "negative_score"}
        )
        triplets = renamed.select(
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
        )
        return materialize(triplets, "hard_negatives")


class _BlockGrid:
    """A grid of anchor blocks by candidate blocks, hash-partitioned by id to avoid skew from any label or vector."""

    def __init__(self, vectors: DataFrame, tiling: TilingConfig) -> None:
        num_rows, num_anchors, max_dim = vectors.agg(
            F.count("*"), count_if("is_anchor"), F.max(size("vector"))
        ).first()
        self._vectors, self._tiling = vectors, tiling
        self._anchor_blocks = (
            num_anchors * (max_dim or 1) // tiling.anchor_components + 1
        )
        blocks_for_parallelism = min(
            compute_partition_count(vectors.sparkSession) // self._anchor_blocks,
            num_rows // _MIN_ROWS_PER_TASK,
        )
        self._candidate_blocks = max(
            num_rows * (max_dim or 1) // tiling.candidate_components + 1,
            blocks_for_parallelism,
        )

    def clustered_anchors(self) -> DataFrame:
        """Return the anchors with their ``anchor_block`` and their ``cluster`` within that block."""
        anchors = self._vectors.filter("is_anchor").select(
            *_VECTOR_COLUMNS, _assign_block("anchor_block", self._anchor_blocks)
        )
        cluster_size = self._tiling.anchors_per_cluster
        schema = f"{anchors.schema.toDDL()}, cluster bigint"
        return anchors.groupBy("anchor_block").applyInArrow(
            lambda block: _cluster_block(block, cluster_size), schema
        )

    def search(self, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
        """Return the top ``count`` rows in each of an anchor's score ``bands``.

        ``search`` is the 1-based index of the band, and ``place`` is the row's rank within it.
        """
        candidate_block = _assign_block("candidate_block", self._candidate_blocks)
        sides = (
            anchors.select(
                "*", _explode_blocks("candidate_block", self._candidate_blocks)
            ),
            self._vectors.select(
                *_VECTOR_COLUMNS,
                candidate_block,
                _explode_blocks("anchor_block", self._anchor_blocks),
            ),
        )
        num_tiles = self._anchor_blocks * self._candidate_blocks
        anchor_groups, candidate_groups = (
            side.repartition(num_tiles, *_TILE_KEYS).groupBy(*_TILE_KEYS)
            for side in sides
        )
        hits = anchor_groups.cogroup(candidate_groups).applyInArrow(
            lambda a, b: _search_tile(a, b, same_label, count), _HITS_SCHEMA
        )
        return top_n_rows(
            hits, [desc("score"), "id"], count, keys=["anchor_id", "search"]
        )


def _select_valid_vectors(
    df: DataFrame,
    is_anchor: Column,
    id_column: str,
    vector_column: str,
    label_column: str,
) -> DataFrame:
    typed_df = df.select(
        column(id_column).cast("bigint").alias("id"),
        column(label_column).cast("string").alias("label"),
        column(vector_column).cast("array<bigint>").alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = typed_df.dropna(subset=["id", "label"]).filter(squared_norm < 2.0**62)
    min_record = F.min(struct("label", "vector", "is_anchor")).alias("least")
    return valid_df.groupBy("id").agg(min_record).select("id", "least.*")


def _assign_block(name: str, num_blocks: int) -> Column:
    return pmod(xxhash64("id"), lit(num_blocks)).cast("int").alias(name)


def _explode_blocks(name: str, num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1))).alias(name)


def _percent_of(score: Column, percent: int) -> Column:
    """Return ``percent`` percent of ``score``, rounded down, using exact decimal arithmetic."""
    scaled = floor(score.cast("decimal(19,0)") * percent / 100)
    return greatest(least(scaled, lit(HIGHEST)), lit(-HIGHEST)).cast("bigint")


def _cluster_block(anchors: pa.Table, anchors_per_cluster: int) -> pa.Table:
    clusters = spherical_kmeans(
        VectorBatch.of(anchors), math.ceil(len(anchors) / anchors_per_cluster)
    )
    return anchors.append_column("cluster", pa.array(clusters))


def _search_tile(
    anchors: pa.Table, candidates: pa.Table, same_label: bool, count: int
) -> pa.Table:
    combined = VectorBatch.of(
        pa.concat_tables(
            [anchors.select(_VECTOR_COLUMNS), candidates.select(_VECTOR_COLUMNS)]
        )
    )
    anchor_batch = combined.take(slice(len(anchors)))
    candidate_batch = combined.take(slice(len(anchors), None))
    bands = anchors["bands"].combine_chunks()
    anchor_indices = bands.value_parent_indices().to_numpy()
    queries = RangeQueries(
        anchor_indices,
        *(bands.flatten().field(bound).to_numpy() for bound in ("low", "high")),
    )
    hits = search_clusters(
        anchor_batch,
        anchors["cluster"].to_numpy(),
        queries,
        candidate_batch,
        same_label,
        count,
    )
    query_idx, hit_idx = np.nonzero(hits.scores != LOWEST)
    return pa.table(
        {
            "anchor_id": anchor_batch.ids[anchor_indices[query_idx]],
            "search": (
                query_idx
                - np.searchsorted(anchor_indices, anchor_indices[query_idx])
                + 1
            ).astype(np.int32),
            "id": hits.ids[query_idx, hit_idx],
            "score": hits.scores[query_idx, hit_idx],
        }
    )
