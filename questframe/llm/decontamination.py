"""Detect benchmark contamination in a corpus using spaced seeds, tolerating word substitutions."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    count_if,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    nullif,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
)

from questframe.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    MISSING_ID,
    ROW_COLUMN,
    add_document_keys,
    restore_original_rows,
    text_of,
    limit_arrow_batch_size,
)
from questframe.llm.spaced_seeds import (
    FILTER_BITS,
    SeedFamily,
    complete_seeds,
    find_overlapping_windows,
    generate_seeds,
    extract_seed_windows,
)
from questframe.llm.words import iter_chunk_slices
from questframe.operators.combining import Lookup
from questframe.scratch import ScratchSpace, materialize

# Maximum number of benchmark contexts that a seed hit is compared with. Does not affect the result.
CONTEXTS_PER_SEED = 8

_ENTRIES_PER_SEED = 4
_WINDOW_KEYS = ["length", "tokens"]


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    family: SeedFamily = SeedFamily(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``overlaps`` with ``benchmark``, a table of ``item_id`` and ``text``.

    An overlap holds an item id and the document's token range from ``start`` up to ``end``. A window that matches
    several items, such as a shared prompt, is attributed to the lowest item id. Overlapping or adjacent windows of
    the same item are merged. Tokens are lowercased runs of letters and digits, so punctuation and layout are ignored.
    An item shorter than the window is treated as one window, with proportionally fewer substitutions allowed. Every
    item is searched for, so exclude common phrases such as "yes" from the benchmark.

    Null and empty texts on either side never match, and long texts are not truncated. Duplicate items count once,
    while duplicate rows each get their overlaps. Null ids are returned as null. An empty benchmark yields empty
    lists, and an empty corpus yields no rows.
    """
    documents = add_document_keys(docs, id_column, text_column)
    spans = _find_overlap_spans(documents, benchmark, family)
    spans_by_doc = spans.groupBy(*KEY_COLUMNS).agg(
        sort_array(collect_list(struct("item_id", "start", "end"))).alias("found")
    )
    joined = documents.select(*KEY_COLUMNS, "doc_id").join(
        spans_by_doc, KEY_COLUMNS, "left"
    )
    return joined.select("doc_id", coalesce("found", array()).alias("overlaps"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    family: SeedFamily = SeedFamily(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that have no benchmark overlap, as defined by :func:`find_overlaps`."""
    documents = add_document_keys(docs, id_column, text_column)
    spans = _find_overlap_spans(documents, benchmark, family)
    contaminated = Lookup(
        materialize(spans.groupBy(*KEY_COLUMNS).count(), "contaminated"),
        KEY_COLUMNS,
        stored=True,
    )
    flagged_docs = contaminated.join(
        documents.select(*KEY_COLUMNS, ROW_COLUMN), KEY_COLUMNS, keep_unmatched=True
    )
    return restore_original_rows(flagged_docs.filter(col("count").isNull()))


def _find_overlap_spans(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily
) -> DataFrame:
    limit_arrow_batch_size(documents.sparkSession)
    item_id = coalesce(col("item_id").cast("bigint"), lit(MISSING_ID)).alias("item")
    with ScratchSpace(documents.sparkSession) as scratch:
        benchmark_seeds = _extract_seeds(
            benchmark.select(item_id, text_of("text").alias("text")),
            family,
            range(1, family.window + 1),
        )
        contexts = benchmark_seeds.groupBy("seed", "length", "context").agg(
            F.min("item").alias("item")
        )
        contexts = scratch.store(contexts, "item_contexts")
        hot_seeds = (
            contexts.groupBy("seed").count().filter(col("count") > CONTEXTS_PER_SEED)
        )
        hot_seeds = Lookup(
            scratch.store(hot_seeds, "crowded_seeds"), ["seed"], stored=True
        )
        flagged_contexts = hot_seeds.join(contexts, ["context"], keep_unmatched=True)

        # Collapse each hot seed to a single entry with a null item.
        entry_columns = [
            when(col("count").isNull(), col(name)) for name in ("item", "context")
        ]
        entries = flagged_contexts.select("seed", *entry_columns).toDF(
            "seed", "item", "item_context"
        )
        entries = scratch.store(entries.distinct(), "entries")
        lengths = [row.length for row in contexts.select("length").distinct().collect()]
        training_seeds = _extract_seeds(
            documents.select(*KEY_COLUMNS, "text"),
            family,
            lengths,
            _build_seed_filter(entries),
        )
        lookup = Lookup(entries, ["seed"], lit(_ENTRIES_PER_SEED), stored=True)
        hits = scratch.store(
            lookup.join(training_seeds, [*KEY_COLUMNS, "position"]).drop("seed"),
            "seed_hits",
        )

        window_schema = f"{KEY_SCHEMA}, length bigint, item bigint, start bigint"
        windows = _flat_map_batches(
            hits.filter(isnotnull("item")),
            lambda batch: find_overlapping_windows(batch, family),
            window_schema,
        )
        if hot_seeds.size:
            hot_hits = hits.filter(isnull("item")).drop("item", "item_context")
            hot_contexts = flagged_contexts.filter(isnotnull("count")).select(
                "item", lit(0).alias("position"), "length", "context"
            )
            windows = windows.unionByName(
                _find_hot_seed_overlaps(hot_hits, hot_contexts, family, scratch)
            )
        return materialize(_merge_windows(windows), "benchmark_overlaps")


def _extract_seeds(
    texts: DataFrame,
    family: SeedFamily,
    lengths: Iterable[int],
    seed_filter: Broadcast | None = None,
) -> DataFrame:
    families = [family.shortened(length) for length in lengths]
    keys_df = texts.drop("text")

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunk_slices(batch["text"]):
            yield from generate_seeds(
                batch[chunk], families, family.window, seed_filter and seed_filter.value
            )

    schema = f"{keys_df.schema.toDDL()}, seed bigint, position bigint, length bigint, context binary"
    return _flat_map_batches(
        texts.withColumn("text", make_valid_utf8("text")), process_batch, schema
    )


def _find_hot_seed_overlaps(
    hits: DataFrame, contexts: DataFrame, family: SeedFamily, scratch: ScratchSpace
) -> DataFrame:
    """Find overlapping windows around seeds shared by many items, without comparing every hit with every item.

    The distinct windows on each side are hashed under all masks, so the work is linear in items plus documents.
    """

    def extract_windows(seeds: DataFrame) -> DataFrame:
        schema = f"{seeds.drop('position', 'context').schema.toDDL()}, start bigint, tokens binary"
        return _flat_map_batches(
            seeds, lambda batch: extract_seed_windows(batch, family), schema
        )

    def hash_windows(
        distinct_windows: DataFrame, seed_filter: Broadcast | None = None
    ) -> DataFrame:
        schema = f"{distinct_windows.schema.toDDL()}, seed bigint"
        return _flat_map_batches(
            distinct_windows,
            lambda batch: complete_seeds(
                batch, family, seed_filter and seed_filter.value
            ),
            schema,
        )

    min_item = F.min("item").alias("item")
    benchmark_seeds = (
        hash_windows(extract_windows(contexts).groupBy(*_WINDOW_KEYS).agg(min_item))
        .groupBy("seed")
        .agg(min_item)
    )
    benchmark_seeds = scratch.store(benchmark_seeds, "complete_seeds")
    doc_windows = scratch.store(extract_windows(hits).distinct(), "crowded_windows")
    probe_seeds = hash_windows(
        doc_windows.select(*_WINDOW_KEYS).distinct(),
        _build_seed_filter(benchmark_seeds),
    )
    matched = (
        Lookup(benchmark_seeds, ["seed"], stored=True)
        .join(probe_seeds, _WINDOW_KEYS)
        .groupBy(*_WINDOW_KEYS)
        .agg(min_item)
    )
    matched = Lookup(
        scratch.store(matched, "matched_windows"),
        _WINDOW_KEYS,
        lit(_ENTRIES_PER_SEED),
        stored=True,
    )
    return matched.join(doc_windows, [*KEY_COLUMNS, "start"]).drop("tokens")


def _build_seed_filter(seeds: DataFrame) -> Broadcast:
    """Broadcast a fixed-size bitmap of the benchmark seeds, used to filter out most training seeds before the join."""
    bit_index = pmod("seed", lit(1 << FILTER_BITS))
    bit_masks = seeds.select(
        shiftright(bit_index, 3).cast("int").alias("byte"),
        F.pow(2, bit_index % 8).cast("smallint").alias("bit"),
    )
    nonzero_bytes = bit_masks.groupBy("byte").agg(bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << FILTER_BITS >> 3, np.uint8)
    bitmap[nonzero_bytes["byte"].to_numpy()] = nonzero_bytes["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitmap)


def _merge_windows(windows: DataFrame) -> DataFrame:
    end = (col("start") + col("length")).alias("end")
    attributed = windows.groupBy(*KEY_COLUMNS, "start", end).agg(
        nullif(F.min("item"), lit(MISSING_ID)).alias("item_id")
    )
    window_spec = Window.partitionBy(*KEY_COLUMNS, "item_id").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = attributed.withColumn("after_gap", col("start") > max_previous_end)
    with_span_ids = with_gap_flags.withColumn(
        "span", count_if("after_gap").over(window_spec)
    )
    spans = with_span_ids.groupBy(*KEY_COLUMNS, "item_id", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.drop("span")


def _flat_map_batches(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    return df.mapInArrow(
        lambda batches: (result for batch in batches for result in function(batch)),
        schema,
    )
