"""Document keys and conventions shared by the corpus operators.

The operators accept any DataFrame with an integer id column and a text column, and follow these rules:

- A document is identified by its id and text. Rows that match on both are the same document.
- Documents are ordered by id, nulls last. Different texts with the same id are ordered by a hash of the text.
- Null text is treated as an empty string.
- Other columns are never read, regardless of their names. An operator that returns them passes them through
  unchanged, except that a column it adds overwrites any existing column of the same name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)

from questframe.functions.columns import column, quote_identifier
from questframe.session import set_default_conf

KEY_COLUMNS = ["key", "version"]
KEY_SCHEMA = "key bigint, version binary"
ROW_COLUMN = "row"
MISSING_ID = 2**63 - 1


def add_document_keys(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return ``doc_id``, ``text``, the non-null ``KEY_COLUMNS`` and the original row as a struct in ``ROW_COLUMN``.

    ``version`` distinguishes texts that share a ``key`` using 128 bits of their SHA-256. The ids are scanned for
    duplicates first. If they are unique, ``version`` is left empty to avoid computing the hash and carrying it through
    every shuffle.
    """
    doc_id = column(id_column).cast("bigint")
    text = text_of(text_column)
    key = coalesce(doc_id, lit(MISSING_ID)).alias("key")
    has_unique_keys = docs.groupBy(key).count().filter(col("count") > 1).isEmpty()
    version = lit(b"") if has_unique_keys else unhex(substring(sha2(text, 256), 1, 32))
    return docs.select(
        doc_id.alias("doc_id"),
        key,
        version.alias("version"),
        text.alias("text"),
        struct("*").alias(ROW_COLUMN),
    )


def restore_original_rows(
    df: DataFrame, updates: dict[str, Column] | None = None
) -> DataFrame:
    """Restore the rows passed to :func:`add_document_keys`, replacing or adding the columns in ``updates``."""
    row = col(ROW_COLUMN)
    for name, value in (updates or {}).items():
        row = row.withField(quote_identifier(name), value)
    return df.select(row.alias(ROW_COLUMN)).select(f"{ROW_COLUMN}.*")


def text_of(name: str) -> Column:
    """Cast the column ``name`` to string, replacing nulls with an empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def assign_fold(id_column: str, num_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id as a decimal string, modulo ``num_folds``."""
    return crc32(column(id_column).cast("string").cast("binary")) % num_folds


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless already configured. Spark's 64 MB default strains executor memory."""
    set_default_conf(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
