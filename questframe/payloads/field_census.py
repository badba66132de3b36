"""Profile the fields and types in JSON payloads with an unknown schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    create_map,
    lit,
    monotonically_increasing_id,
    schema_of_variant,
    substring,
    when,
)

from questframe.operators.combining import union_by_name
from questframe.operators.json_parsing import with_parsed_json
from questframe.scratch import ScratchSpace, materialize

# Maps the prefix of a variant's schema string to its JSON leaf type.
_LEAF_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
}
# Nesting levels flattened per pass. Most payloads are shallow, but the rest may be very deeply nested.
_FIRST_LEVELS, _LATER_LEVELS = 8, 24


def field_census(responses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the occurrence count, response count and numeric min/max per key, leaf path and type.

    Invalid JSON payloads are skipped. A path looks like ``$.playerstats.stats[].value``. Each pass flattens several
    levels of arrays and objects without a shuffle, and passes repeat until no nested nodes remain.
    """
    parsed = with_parsed_json(responses, col("payload"), "variant").filter(
        "well_formed"
    )
    root_columns = {
        "response": monotonically_increasing_id(),
        "path": lit("$"),
        "node": col("body"),
    }
    nodes = parsed.withColumns(root_columns).select(*keys, *root_columns)
    max_depth = _FIRST_LEVELS
    with ScratchSpace(responses.sparkSession) as scratch:
        pass_results = []
        while not pass_results or not nodes.isEmpty():
            pass_results.append(
                scratch.store(_flatten_json_nodes(nodes, max_depth), "nodes")
            )
            nodes, max_depth = (
                pass_results[-1]
                .filter(col("value_type").isNull())
                .select(*nodes.columns),
                _LATER_LEVELS,
            )
        field_stats = (
            union_by_name(pass_results)
            .filter(col("value_type").isNotNull())
            .groupBy(*keys, "path", "value_type")
            .agg(
                count("*").alias("occurrences"),
                count_distinct("response").alias("responses"),
                F.min("number").alias("min_number"),
                F.max("number").alias("max_number"),
            )
        )
        return materialize(field_stats, "field_census")


def _flatten_json_nodes(nodes: DataFrame, max_depth: int) -> DataFrame:
    """Return leaves down to ``max_depth`` with their ``value_type`` and ``number``, plus arrays and objects at that depth."""
    flattened = nodes
    is_child = col("pos").isNotNull()
    path_segment = when(is_child, coalesce(concat(lit("."), "key"), lit("[]")))
    child_columns = {
        "path": concat_ws("", "path", path_segment),
        "node": when(is_child, col("value")).otherwise(col("node")),
    }
    for _ in range(max_depth):
        children = nodes.sparkSession.tvf.variant_explode_outer(col("node").outer())
        flattened = (
            flattened.select(*nodes.columns)
            .lateralJoin(children)
            .withColumns(child_columns)
        )

    type_map = create_map(
        *[lit(text) for entry in _LEAF_TYPES.items() for text in entry]
    )
    value_type = when(col("node").isNull(), "null").otherwise(
        type_map[substring(schema_of_variant("node"), 1, 3)]
    )
    typed_nodes = flattened.withColumn("value_type", value_type)
    is_leaf = col("value_type").isNotNull()
    return typed_nodes.filter(is_leaf | is_child).select(
        *nodes.drop("node").columns,
        "value_type",
        when(col("value_type") == "number", col("node").try_cast("double")).alias(
            "number"
        ),
        when(~is_leaf, col("node")).alias("node"),
    )
