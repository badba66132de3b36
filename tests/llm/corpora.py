"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from questframe.operators.reshaping import create_literal_table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "version",
    "row",
    "line",
    "score",
    "count",
    "fingerprint",
    "block",
    "spans",
    "found",
    "kept",
]


def corpus(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows or texts numbered from 0, plus columns with conflicting names."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    schema = "doc_id bigint, text string, " + ", ".join(
        f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES
    )
    return create_literal_table(
        spark, [[*row, *CONFLICTING_COLUMN_NAMES] for row in rows], schema
    ).repartition(3)


def random_text(seed, num_words, vocabulary=5000):
    """Generate random words with occasional full stops."""
    rng = random.Random(seed)
    return " ".join(
        make_word(rng.randrange(vocabulary)) + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )


def make_word(number):
    """Map a number to a unique pronounceable word."""
    return "".join(
        "bdfgklmnst"[int(digit)] + "aeiou"[i % 5] for i, digit in enumerate(str(number))
    )


def edge_case_rows(first_id=1000):
    """Return rows with null, empty, blank, non-ASCII and very long texts, a duplicate row, a duplicate id and a null id."""
    texts = [None, "", " \n\t\r\n", "É😀 ß x\x00y\x0bZ", random_text("long", 30_000)]
    duplicate_row = (first_id + 10, random_text("twice", 40))
    same_id_rows = [
        (first_id + 11, random_text("one", 30)),
        (first_id + 11, random_text("other", 30)),
    ]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        (None, random_text("nameless", 30)),
    ]


def split_words(text):
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    """Lowercase only the ASCII letters in ``text``."""
    return (text or "").encode().lower().decode()


def sort_by_id(rows):
    """Sort rows by id, with nulls last."""
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, repr(row[1:])))


def table_rows(data_dir, table_name, *columns):
    """Read the given columns of a Parquet table as tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def find_hash_collision(spark):
    """Find two unrelated texts of different lengths that collide under Spark's 32-bit hash."""
    text_expr = "concat_ws(' ', transform(sequence(0, 24 + int(id % 2) * 20), n -> hex(xxhash64(id, n))))"
    texts = spark.range(300_000).selectExpr(f"{text_expr} AS text", "id % 2 AS is_long")
    short_expr, long_expr = (
        f"max(if({condition}, text, NULL))"
        for condition in ("is_long = 0", "is_long = 1")
    )
    collisions = (
        texts.groupBy(F.hash("text"))
        .agg(expr(short_expr).alias("short"), expr(long_expr).alias("long"))
        .dropna()
    )
    return min((row.short, row.long) for row in collisions.collect())
