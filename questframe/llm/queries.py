"""Queries that run the corpus operators with production settings on the tables in a data directory."""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    format_string,
    isnull,
    lit,
    regexp_replace,
    sha2,
    size,
    struct,
    trim,
)

from questframe.llm.captures import (
    assemble_captures,
    get_metadata_field,
    resolve_revisits,
)
from questframe.llm.corpus import assign_fold
from questframe.llm.decontamination import find_overlaps
from questframe.llm.divergence import audit_sources
from questframe.llm.hard_negatives import mine_hard_negatives, quantise
from questframe.llm.line_dedup import drop_repeated_lines
from questframe.llm.lm_scoring import score_documents
from questframe.llm.mixing import mix_sources, word_count
from questframe.llm.packing import pack_documents
from questframe.llm.pseudonyms import pseudonymise
from questframe.llm.quality import QualityModel
from questframe.llm.simhash import find_near_duplicate_groups
from questframe.llm.substring_dedup import remove_repeated_spans
from questframe.llm.warc import read_records, write_archives
from questframe.operators.combining import union_by_name
from questframe.operators.ordering import with_row_position
from questframe.scratch import materialize
from questframe.sources.tables import get_output_path, read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
QUALITY_THRESHOLD = 0.5
SECRET_CONFIG_KEY = "spark.questframe.pseudonyms.secret"
SECRET_ENV_VAR = "QUESTFRAME_PSEUDONYM_SECRET"


def get_tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the byte-level BPE vocabulary in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    documents = read_table(spark, data_dir, "documents")
    pieces = pack_documents(
        documents, get_tokenizer_path(), END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and count the lines removed from each document."""
    return drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), max_edits=2
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under language models trained on 90% of the documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 10).eqNullSafe(0)
    scores = score_documents(documents, documents.filter(~held_out))
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document, using the secret from the Spark config or else the environment."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None) or os.environ.get(SECRET_ENV_VAR)
    if not secret:
        raise ValueError(
            f"Pseudonyms need a secret. Set {SECRET_CONFIG_KEY} or the variable {SECRET_ENV_VAR}."
        )
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymised = pseudonymise(documents, secret.encode())
    return pseudonymised.select(
        "doc_id",
        "text",
        size("pseudonyms").cast("bigint").alias("n_replaced"),
        "pseudonyms",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a contamination flag for each document and the locations of any benchmark passages it contains."""
    overlaps = find_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlaps.select(
        "doc_id", (size("overlaps") > 0).alias("contaminated"), "overlaps"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back to report each capture's payload and revisit target.

    Duplicate input rows produce one capture and one output row. Rerunning with the same ``output`` overwrites the
    archives.
    """
    archive_dir = get_output_path(spark, output, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC))
    captures = assemble_captures(read_records(spark, archive_dir, keep_content=False))
    pages = captures.select(
        "capture_id",
        "response",
        get_metadata_field("page-id").cast("bigint").alias("page_id"),
    )
    payload_fields = ("payload_bytes", "payload_digest")
    resolved = resolve_revisits(
        pages, struct("page_id", *[f"response.{name}" for name in payload_fields])
    )
    return resolved.select(
        "page_id",
        *[
            coalesce(f"original.{name}", f"response.{name}").alias(name)
            for name in payload_fields
        ],
        "response.record_type",
        col("original.page_id").alias("refers_to"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and the first document in its near-duplicate group.

    Groups are the connected components of documents linked by a Hamming distance of at most 3.
    """
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 20 or more words, returning each document's word counts and a digest of the rest."""
    deduplicated = remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_words=20
    )
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on two thirds of the labels."""
    documents = read_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 3).eqNullSafe(1)
    model = QualityModel.fit(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    documents = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        documents.select("doc_id", "source", word_count(col("text")).alias("size")),
        "sizes",
    )
    sources = doc_sizes.select("source", isnull("source").alias("unnamed")).distinct()
    weights = with_row_position(sources, [], ["unnamed", "source"]).withColumn(
        "weight", col("position") % 3 + 1
    )
    mixed = mix_sources(
        doc_sizes, weights, col("size"), share=1.0, max_rate=3.0, keep_unused=True
    )
    sampled_words = (col("copy") * col("size")).alias("taken")
    return mixed.filter(col("copy") == col("copies")).select(
        "doc_id", "size", "source_size", "target", sampled_words
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine five hard negatives for each of five positives, using every hundredth embedding as an anchor."""
    return build_training_triplets(read_table(spark, data_dir, "embeddings"))


def build_training_triplets(embeddings: DataFrame) -> DataFrame:
    """Compute :func:`hard_negatives` for any embeddings DataFrame, with vectors quantised to steps of 1/256."""
    quantised = embeddings.withColumn("embedding", quantise(col("embedding"), 256))
    return mine_hard_negatives(
        quantised, col("vec_id") % 100 == 0, positives=5, negatives=5, percent=(80, 100)
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise divergences between same-language sources and each source's ten most overrepresented terms."""
    audit = audit_sources(
        read_table(spark, data_dir, "documents"),
        min_documents=10,
        smoothing=2,
        top_terms=10,
    )
    parts = [
        audit.pairs.withColumn("part", lit("pair")),
        audit.terms.withColumn("part", lit("term")),
    ]
    return union_by_name(parts).select(
        "lang", "source", "part", "item", "value", "rank"
    )
