"""Group WARC records into captures, with one nested row per request/response exchange."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    length,
    lit,
    md5,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from questframe.llm.warc import CONTENT_TYPES
from questframe.operators.combining import Lookup
from questframe.scratch import ScratchSpace, materialize

_COMPANION_TYPES = ("request", "metadata")
_COMPANION_FIELDS = ["warc_date", "record_id", "http_head", "payload"]
_RESPONSE_FIELDS = [
    *_COMPANION_FIELDS,
    "record_type",
    "refers_to",
    "payload_bytes",
    "payload_digest",
]
_BYTES_PER_ENTRY = 32


def assemble_captures(records: DataFrame, records_per_row: int = 10_000) -> DataFrame:
    """Return one row per capture, with ``capture_id``, ``target_uri``, ``response``, ``requests`` and ``metadata``.

    A capture consists of a response, resource or revisit record, which provides its id, plus the request and metadata
    records linked to it by ``WARC-Concurrent-To``. Crawlers differ in which record carries that header, so links are
    undirected and may pass through one intermediate request or metadata record. A capture can span multiple files.

    A heavily skewed capture, linked to a large share of the crawl, would not fit in one task. Captures with more than
    ``records_per_row`` records are therefore split into rows of roughly that size, numbered by ``part``. Part 0
    contains the response and is the only part of a typical capture.

    A record linked to several responses is assigned to the one with the fewest hops, with ties broken by lowest id.
    An unmatched record becomes its own capture with a null ``response``. Records are deduplicated by id, and a missing
    id is replaced by a content hash. Other record types are dropped. Empty input produces an empty result.
    """
    if records_per_row < 1:
        raise ValueError("records_per_row must be positive.")
    relevant = records.filter(
        col("record_type").isin(*CONTENT_TYPES, *_COMPANION_TYPES)
    )
    relevant = relevant.select("target_uri", "concurrent_to", *_RESPONSE_FIELDS)
    with_ids = relevant.withColumn(
        "record_id", coalesce("record_id", md5(to_json(struct("*"))))
    )
    is_response = col("record_type").isin(*CONTENT_TYPES)

    def collect_companions(record_type: str) -> Column:
        collected = collect_list(
            when(col("record_type") == record_type, struct(*_COMPANION_FIELDS))
        )
        return sort_array(collected)

    with ScratchSpace(records.sparkSession) as scratch:
        staged = scratch.store(with_ids, "records")
        responses = staged.filter(is_response).withColumn(
            "capture_id", col("record_id")
        )
        assignments = _split_large_captures(
            _resolve_capture_ids(staged, responses, scratch), records_per_row, scratch
        )
        companions = (
            staged.filter(~is_response)
            .dropDuplicates(["record_id"])
            .join(assignments, "record_id", "left")
        )
        companions = companions.withColumn(
            "capture_id", coalesce("capture_id", "record_id")
        )
        capture_records = responses.unionByName(companions, allowMissingColumns=True)
        captures = capture_records.groupBy(
            "capture_id", zeroifnull("part").alias("part")
        ).agg(
            coalesce(
                F.min(when(is_response, col("target_uri"))), F.min("target_uri")
            ).alias("target_uri"),
            F.min(when(is_response, struct(*_RESPONSE_FIELDS))).alias("response"),
            collect_companions("request").alias("requests"),
            collect_companions("metadata").alias("metadata"),
        )
        return materialize(captures, "captures")


def resolve_revisits(captures: DataFrame, fields: Column) -> DataFrame:
    """Add an ``original`` column with ``fields`` from the capture each revisit refers to, or null for other rows."""
    referenced_ids = (
        captures.select(col("response.refers_to").alias("refers_to"))
        .dropna()
        .distinct()
    )
    with_response = captures.filter(col("response").isNotNull())
    originals = with_response.select(
        col("capture_id").alias("refers_to"), fields.alias("original")
    )
    originals = materialize(
        originals.join(referenced_ids, "refers_to", "semi"), "revisited"
    )
    weight = 2 + floor(length(to_json(struct("original"))) / _BYTES_PER_ENTRY)
    with_join_key = captures.withColumn("refers_to", col("response.refers_to"))
    lookup = Lookup(originals, ["refers_to"], weight, stored=True)
    revisits = lookup.join(
        with_join_key.filter(col("refers_to").isNotNull()),
        ["capture_id"],
        keep_unmatched=True,
    )
    non_revisits = with_join_key.filter(col("refers_to").isNull())
    return non_revisits.unionByName(revisits, allowMissingColumns=True).drop(
        "refers_to"
    )


def get_metadata_field(name: str) -> Column:
    """Return the first value of the field ``name`` in a capture's metadata records, or null if missing or empty."""
    metadata_text = array_join(
        transform("metadata", lambda record: record["payload"].cast("string")), "\n"
    )
    return nullif(
        regexp_extract(metadata_text, rf"(?im)^\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def _split_large_captures(
    assignments: DataFrame, records_per_row: int, scratch: ScratchSpace
) -> DataFrame:
    """Add a hash-based ``part`` number to each record, or null if its capture fits in one row."""
    part_counts = assignments.groupBy("capture_id").agg(
        ceil(count("*") / records_per_row).alias("parts")
    )
    large_captures = Lookup(
        scratch.store(part_counts.filter(col("parts") > 1), "large_captures"),
        ["capture_id"],
        stored=True,
    )
    joined = large_captures.join(assignments, ["record_id"], keep_unmatched=True)
    return joined.select(
        *assignments.columns, pmod(xxhash64("record_id"), "parts").alias("part")
    )


def _resolve_capture_ids(
    records: DataFrame, responses: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``capture_id`` for each ``record_id`` that is one or two hops from a response."""
    directed_links = scratch.store(
        records.select("record_id", explode("concurrent_to").alias("other")).distinct(),
        "links",
    )
    links = directed_links.union(directed_links.select("other", "record_id"))
    response_ids = scratch.store(
        responses.select("record_id").distinct(), "response_ids"
    )
    one_hop = scratch.store(
        _propagate_capture_ids(
            links, response_ids.withColumn("capture_id", col("record_id"))
        ),
        "direct_owners",
    )
    reachable = one_hop.withColumn("hops", lit(1)).unionByName(
        _propagate_capture_ids(links, one_hop).withColumn("hops", lit(2))
    )
    nearest_capture_id = F.min(struct("hops", "capture_id"))["capture_id"]
    return scratch.store(
        reachable.groupBy("record_id").agg(nearest_capture_id.alias("capture_id")),
        "owners",
    )


def _propagate_capture_ids(links: DataFrame, assignments: DataFrame) -> DataFrame:
    """Assign each record the minimum ``capture_id`` among its neighbours in the materialized ``assignments``.

    The join key can be heavily skewed, as much of a crawl may reference one record, so the join is broadcast or salted.
    """
    weight = 1 + floor(
        (octet_length("other") + octet_length("capture_id")) / _BYTES_PER_ENTRY
    )
    lookup = Lookup(
        assignments.withColumnRenamed("record_id", "other"),
        ["other"],
        weight,
        stored=True,
    )
    return (
        lookup.join(links, ["record_id"])
        .groupBy("record_id")
        .agg(F.min("capture_id").alias("capture_id"))
    )
