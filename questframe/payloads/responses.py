"""Shared helpers for parsing, validating and deduplicating raw API responses.

A raw response records one HTTP call: ``response_id``, the request keys, ``fetched_at``, ``status_code`` and
``payload``. Rows with the same ``response_id`` are duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode, when

from questframe.operators.json_parsing import with_parsed_json
from questframe.operators.ordering import drop_sparse_duplicates, latest_per_key

STATUS_OK = "ok"
FETCH_ORDER = ("fetched_at", "response_id")


def get_successful_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return an endpoint's HTTP 200 responses, deduplicated by ``response_id``."""
    successful = responses.filter(
        (col("endpoint") == endpoint) & (col("status_code") == 200)
    )
    return drop_sparse_duplicates(successful, "response_id")


def parse_bodies(responses: DataFrame, schema: str) -> DataFrame:
    """Return the HTTP 200 responses with well-formed JSON, with the payload parsed into ``body``."""
    parsed = with_parsed_json(
        responses.filter(col("status_code") == 200), col("payload"), schema
    )
    return parsed.filter("well_formed").drop("well_formed")


def classify_responses(
    responses: DataFrame,
    schema: str,
    is_complete: Column,
    is_private: Column | None = None,
) -> DataFrame:
    """Parse payloads into ``body`` and add a ``status`` column with the first rejection reason, or ``'ok'``.

    ``is_complete`` and ``is_private`` are predicates on the body. The payload of a failed request is not
    parsed, even if it is valid JSON.
    """
    successful_payload = when(col("status_code") == 200, col("payload"))
    status = (
        when(col("status_code").isNull(), "no_response")
        .when(col("status_code") != 200, "http_error")
        .when(~col("well_formed"), "malformed")
        .when(lit(False) if is_private is None else is_private, "private")
        .when(is_complete, STATUS_OK)
        .otherwise("incomplete")
    )
    return (
        with_parsed_json(responses, successful_payload, schema)
        .withColumn("status", status)
        .drop("well_formed")
    )


def rejected(classified: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with status, request keys and raw payload, for quarantine."""
    return classified.filter(col("status") != STATUS_OK).drop("body")


def get_latest_fields(
    parsed: DataFrame, keys: Sequence[str], **fields: Column
) -> DataFrame:
    """For each non-null key, return ``fields`` from the latest parsed response in which they are all non-null.

    Only the extracted fields are shuffled, never the payload, and the input need not be deduplicated first.
    """
    extracted = parsed.select(
        *keys, *FETCH_ORDER, *[expr.alias(name) for name, expr in fields.items()]
    )
    return latest_per_key(extracted.dropna(subset=[*keys, *fields]), keys, FETCH_ORDER)


def explode_with_position(
    df: DataFrame, array_column: Column | str, keep: Sequence[str]
) -> DataFrame:
    """Explode an array into one row per element, with the ``keep`` columns, a 0-based ``pos`` and the ``element``."""
    return df.select(*keep, posexplode(array_column).alias("pos", "element"))
