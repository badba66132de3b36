"""Build training sequences from raw documents: filter by quality, deduplicate, decontaminate and pack.

Each stage takes the session, the previous stage's output, and the directory containing the other tables. Every stage
processes texts of any length without truncation and returns an empty table for empty input. All stages except the last
preserve the input columns, passing extra columns through unchanged regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from questframe.functions.columns import column
from questframe.llm.corpus import ROW_COLUMN, restore_original_rows
from questframe.llm.decontamination import drop_contaminated
from questframe.llm.line_dedup import drop_repeated_lines
from questframe.llm.packing import pack_documents
from questframe.llm.quality import QualityModel
from questframe.llm.queries import (
    END_OF_DOCUMENT_ID,
    QUALITY_THRESHOLD,
    SEQUENCE_TOKENS,
    get_tokenizer_path,
)
from questframe.llm.simhash import drop_near_duplicates
from questframe.scratch import ScratchSpace, materialize
from questframe.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the labelled documents and drop documents that score below the threshold.

    If there are no labels, all documents are kept. Null text is scored as an empty string. Rows with a null id are
    scored but excluded from training, duplicate rows are kept or dropped together, and the threshold is inclusive.
    """
    model = QualityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    scored = model.score(docs.select(struct("*").alias(ROW_COLUMN), "text"))
    return restore_original_rows(scored.filter(col("score") >= QUALITY_THRESHOLD))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, update ``n_chars``, and drop documents left empty.

    Null, empty and blank texts have no lines and are dropped. Duplicate rows count as one document and are kept or
    dropped together. Among identical lines, the one with the lowest document id is kept; null ids sort last.
    """
    cleaned = drop_repeated_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias(ROW_COLUMN))
    )
    non_empty = cleaned.filter(col("n_removed") < col("n_lines"))
    updated = restore_original_rows(
        non_empty, {"text": col("text"), "n_chars": length("text").cast("bigint")}
    )
    return updated.select(*map(column, docs.columns))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster.

    Documents are linked when their SimHashes over three-word shingles are within Hamming distance 3. Null and empty
    texts form one cluster. Duplicate rows are reduced to one, and a row with a null id is kept only if no row in its
    cluster has an id.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, even with a few words substituted.

    Null and empty texts are kept. Matching depends only on the text, so null and duplicate ids have no effect.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return the segments that make up the training sequences, with their token ids.

    Null or empty text yields only the end-of-document token. Duplicate rows are each packed, and null ids sort last.
    """
    segments = pack_documents(
        docs, get_tokenizer_path(), END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for name, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
