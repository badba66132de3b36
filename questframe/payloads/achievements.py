"""Extract each character's latest achievements and reshape them to long or wide format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    forall,
    get,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    when,
)

from questframe.functions.temporal import epoch_millis_to_date
from questframe.operators.ordering import latest_per_key
from questframe.payloads.responses import FETCH_ORDER, STATUS_OK, classify_responses

ACHIEVEMENTS_SCHEMA = """struct<
    total_quantity: bigint, total_points: bigint,
    achievements: array<struct<id: bigint, criteria: struct<is_completed: boolean>, completed_timestamp: bigint>>>"""

NOT_COMPLETED = "none"
MAX_WIDE_COLUMNS = 10_000


def classify(responses: DataFrame) -> DataFrame:
    """Add each response's ``status``. A response is complete if it has both totals and an id in every entry."""
    has_totals = (
        col("body.total_quantity").isNotNull() & col("body.total_points").isNotNull()
    )
    has_ids = forall("body.achievements", lambda entry: entry["id"].isNotNull())
    return classify_responses(responses, ACHIEVEMENTS_SCHEMA, has_totals & has_ids)


def character_achievements(responses: DataFrame) -> DataFrame:
    """Return one row per requested character, from its latest complete response.

    ``achievements`` is an array of ``(id, completed)`` sorted by id, where ``completed`` is a UTC date or
    ``'none'``. A character without a complete response has the status ``'error'`` and null values.
    """
    is_valid = col("status") == STATUS_OK
    candidates = classify(responses).select(
        "realm",
        "player",
        *FETCH_ORDER,
        is_valid.alias("usable"),
        when(is_valid, col("body.total_quantity")).alias("total_achievements"),
        when(is_valid, col("body.total_points")).alias("total_achievement_points"),
        when(
            is_valid, sort_array(transform("body.achievements", _achievement_struct))
        ).alias("entries"),
    )
    entries = col("entries")
    deduplicated_entries = F.filter(
        entries, lambda entry, i: ~entry["id"].eqNullSafe(get(entries, i + 1)["id"])
    )
    return latest_per_key(
        candidates, ["realm", "player"], ["usable", *FETCH_ORDER]
    ).select(
        "realm",
        "player",
        when(col("usable"), STATUS_OK).otherwise("error").alias("status"),
        "total_achievements",
        "total_achievement_points",
        transform(deduplicated_entries, lambda entry: entry.dropFields("pos")).alias(
            "achievements"
        ),
    )


def achievements_to_long(characters: DataFrame) -> DataFrame:
    """Reshape :func:`character_achievements` output to long format. ``completed_on`` is null if not completed."""
    exploded = characters.select(
        "realm",
        "player",
        inline("achievements").alias("achievement_id", "completed_on"),
    )
    return exploded.withColumn("completed_on", col("completed_on").try_cast("date"))


def achievements_to_wide(
    characters: DataFrame, ids: Sequence[int] | None = None
) -> DataFrame:
    """Reshape :func:`character_achievements` output to wide format: one column per id, null where the id is absent.

    Each row already holds the character's full array, so unlike a pivot this needs no shuffle. ``ids``
    defaults to all ids present in the data.
    """
    if ids is None:
        distinct_ids = characters.select(
            explode("achievements.id").alias("id")
        ).distinct()
        ids = sorted(row["id"] for row in distinct_ids.take(MAX_WIDE_COLUMNS + 1))
    if len(ids) > MAX_WIDE_COLUMNS:
        raise ValueError(
            f"There are over {MAX_WIDE_COLUMNS} achievement ids: choose some, or use the long form."
        )
    by_id = characters.withColumn("achievements", map_from_entries("achievements"))
    return by_id.selectExpr(
        "*", *[f"achievements[{id_:d}] AS `{id_:d}`" for id_ in ids]
    ).drop("achievements")


def _achievement_struct(entry: Column, position: Column) -> Column:
    completion_date = when(
        entry["criteria"]["is_completed"],
        epoch_millis_to_date(entry["completed_timestamp"]),
    )
    completed = coalesce(completion_date.cast("string"), lit(NOT_COMPLETED))
    return struct(
        entry["id"].alias("id"), position.alias("pos"), completed.alias("completed")
    )
