"""JSON parsing that rejects invalid syntax but tolerates schema mismatches."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, from_json, get, lit, size, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from questframe.operators.reshaping import evaluate_once
from questframe.session import set_default_conf

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_trouble",
}
# The wrapper object's two keys are randomised so that the input cannot forge them.
_VALUES, _END = (f"{name}_{secrets.token_hex(8)}" for name in ("values", "end"))


def with_parsed_json(df: DataFrame, text: Column, schema: str) -> DataFrame:
    """Parse the JSON in ``text`` once, adding the parsed ``body`` and a ``well_formed`` flag.

    ``schema`` is the body's type as a DDL string. Field names are case-sensitive, and duplicate keys take the last
    value. Missing or mistyped fields become null without affecting other fields; only string fields accept any value,
    as its JSON text. Malformed input has a null body.

    This works around two limitations of ``from_json``. First, it stops after the first value, so it accepts
    ``{} <html>``. The input is therefore embedded in an array inside a wrapper object with two random keys. A second
    value makes the array longer, and input that closes the array adds or removes a key. Second, it reports syntax
    errors and type mismatches in the same way, so those few records are reparsed as variants to tell them apart.
    """
    set_default_conf(df.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = concat(
        lit(f'{{"_frame":{{"{_VALUES}":['), text, lit(f'],"{_END}":[]}}}}')
    )
    wrapper_ddl = f"map<string, array<{schema}>>"
    variant_sql = (
        "try_variant_get(try_parse_json(_quick._trouble), '$._frame', 'variant')"
    )
    fallback = expr(
        f"transform(array({variant_sql}), v -> {_strict_cast_sql('v', DataType.fromDDL(wrapper_ddl))})[0]"
    )
    parsed = evaluate_once(
        df.withColumn(
            "_quick",
            from_json(
                wrapped,
                f"struct<_frame: {wrapper_ddl}, _trouble: string>",
                _STRICT_JSON_OPTIONS,
            ),
        ),
        _frame=when(col("_quick._trouble").isNull(), col("_quick._frame")).otherwise(
            fallback
        ),
    )
    values = col("_frame")[_VALUES]
    end_marker = col("_frame")[_END]
    well_formed = (
        (size("_frame") == 2) & (size(values) == 1) & end_marker.isNotNull()
    ).eqNullSafe(True)
    body = when(well_formed, get(values, 0))
    return parsed.withColumns({"well_formed": well_formed, "body": body}).drop(
        "_quick", "_frame"
    )


def cast_variant_strict(variant_column: str, schema: str) -> Column:
    """Cast a variant column to ``schema`` using the same rules as :func:`with_parsed_json`."""
    return expr(_strict_cast_sql(variant_column, DataType.fromDDL(schema)))


def _strict_cast_sql(variant_sql: str, dtype: DataType, depth: int = 0) -> str:
    """Build SQL that strictly casts a variant to ``dtype``. Spark's own cast would coerce 2.7 to 2 and 7 to true."""
    lambda_var = f"v{depth}"
    map_sql = f"try_cast({variant_sql} AS map<string, variant>)"
    if isinstance(dtype, StructType):
        field_casts = [
            _strict_cast_sql(f"{lambda_var}['{field.name}']", field.dataType, depth + 1)
            for field in dtype
        ]
        fields_sql = ", ".join(
            f"{cast} AS `{name}`"
            for name, cast in zip(dtype.names, field_casts, strict=True)
        )
        return f"transform(array({map_sql}), {lambda_var} -> if({lambda_var} IS NULL, NULL, struct({fields_sql})))[0]"
    if isinstance(dtype, ArrayType):
        element_sql = _strict_cast_sql(lambda_var, dtype.elementType, depth + 1)
        return f"transform(try_cast({variant_sql} AS array<variant>), {lambda_var} -> {element_sql})"
    if isinstance(dtype, MapType):
        return f"transform_values({map_sql}, (k{depth}, {lambda_var}) -> {_strict_cast_sql(lambda_var, dtype.valueType, depth + 1)})"
    if isinstance(dtype, (StringType, VariantType)):
        return f"try_cast({variant_sql} AS {dtype.simpleString()})"
    if dtype.typeName() == "boolean":
        return f"map('true', true, 'false', false)[to_json({variant_sql})]"
    return f"try_cast(to_json({variant_sql}) AS {dtype.simpleString()})"
