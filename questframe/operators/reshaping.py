"""Operators for reshaping DataFrames, such as unpivoting columns and repeating rows."""

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sqrt,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from questframe.functions.columns import column
from questframe.functions.numeric import finite_or_null
from questframe.session import compute_partition_count

_MIN_CHUNK_SIZE = 4096


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as model coefficients. Arrow avoids launching Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(
        *[lit(None).cast(field.dataType).alias(field.name) for field in fields]
    )


def unpivot_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``(*keep, feature, value)`` rows, replacing non-finite values with null."""
    exploded = df.select(
        *keep, posexplode(_to_numeric_array(columns)).alias("_index", "value")
    )
    return exploded.select(
        *keep,
        name_at(columns, "_index").alias("feature"),
        finite_or_null(col("value")).alias("value")
    )


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`unpivot_values` and drop rows whose ``value`` is null."""
    return unpivot_values(df, columns, keep).where(col("value").isNotNull())


def add_missing_features(feature_stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row with ``n`` set to 0 for each of ``columns`` that is missing from the per-feature statistics."""
    features = create_literal_table(
        feature_stats.sparkSession, zip(columns), "feature string"
    )
    return features.join(feature_stats, "feature", "left").fillna({"n": 0})


def unpivot_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Unpivot column pairs into ``(pair, x, y)`` rows where both values are finite. ``pair`` is a 0-based index."""
    columns = sorted({name for pair in pairs for name in pair})
    exploded = df.select(_to_numeric_array(columns).alias("numbers")).withColumn(
        "pair", explode(lit(list(range(len(pairs)))))
    )
    x, y = (
        col("numbers")[lit(list(map(columns.index, names)))[col("pair")]]
        for names in zip(*pairs)
    )
    return exploded.select("pair", x.alias("x"), y.alias("y")).where(
        (F.abs("x") < math.inf) & (F.abs("y") < math.inf)
    )


def name_at(names: Sequence[str], index_column: str) -> Column:
    """Look up the element of ``names`` at the 0-based position in ``index_column``."""
    return lit(list(names))[col(index_column)]


def unpivot_attributes(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot all columns except ``id_columns`` into ``(attribute, attribute_value)`` rows, cast to string."""
    attributes = [
        column(name).cast("string").alias(name)
        for name in df.columns
        if name not in id_columns
    ]
    return df.unpivot(list(id_columns), attributes, "attribute", "attribute_value")


def repeat_rows(df: DataFrame, times: Column, index_column: str) -> DataFrame:
    """Repeat each row ``times`` times, with a 0-based copy index in ``index_column``.

    Each row is first split into chunks that are repartitioned, so a very large count does not cause task skew.
    """
    with_counts = df.withColumn("_times", times.cast("bigint")).where(col("_times") > 0)
    last_index = col("_times") - 1
    chunk_size = greatest(ceil(sqrt("_times")), lit(_MIN_CHUNK_SIZE))
    chunks = with_counts.withColumn(
        "_start", explode(sequence(lit(0), last_index, chunk_size))
    )
    repartitioned = chunks.repartition(compute_partition_count(df.sparkSession))
    copy_indices = sequence("_start", least(col("_start") + chunk_size - 1, last_index))
    return repartitioned.withColumn(index_column, explode(copy_indices)).drop(
        "_times", "_start"
    )


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values instead of recomputing them.

    Predicate pushdown inlines a projected expression into the filter once per reference.
    Spark cannot do that with the output of a generator.
    """
    columns_struct = struct(*[expr.alias(name) for name, expr in columns.items()])
    exploded = df.withColumn("_evaluated", explode(array(columns_struct)))
    return exploded.withColumns(
        {name: col("_evaluated")[name] for name in columns}
    ).drop("_evaluated")


def _to_numeric_array(columns: Sequence[str]) -> Column:
    """Combine columns into a flat array of doubles. A struct per column would generate a loop too large for the JVM to compile."""
    return array(
        *[coalesce(column(name).cast("double"), lit(math.nan)) for name in columns]
    )
