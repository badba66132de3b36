"""Flatten character profiles and use them to enrich the leaderboard."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower

from questframe.functions.text import character_key, realm_key
from questframe.operators.cleaning import drop_columns_containing, drop_incomplete_rows
from questframe.operators.combining import merge
from questframe.payloads.responses import classify_responses, parse_bodies

PROFILE_SCHEMA = """struct<
    id: bigint, name: string, gender: struct<name: string>, faction: struct<name: string>,
    race: struct<name: string>, character_class: struct<name: string>, active_spec: struct<name: string>,
    realm: struct<slug: string>, guild: struct<name: string>, level: bigint, achievement_points: bigint,
    last_login_timestamp: bigint, average_item_level: bigint, equipped_item_level: bigint>"""

# Maps each flattened profile column to its path in the payload.
PROFILE_FIELDS = {
    "id": "id",
    "name": "name",
    "gender": "gender.name",
    "faction": "faction.name",
    "race": "race.name",
    "character_class": "character_class.name",
    "active_spec": "active_spec.name",
    "realm": "realm.slug",
    "guild": "guild.name",
    "level": "level",
    "achievement_points": "achievement_points",
    "last_login": "last_login_timestamp",
    "average_item_level": "average_item_level",
    "equipped_item_level": "equipped_item_level",
}


def profile_columns() -> list[Column]:
    """Return the column expressions that flatten a parsed profile ``body``."""
    return [col(f"body.{path}").alias(name) for name, path in PROFILE_FIELDS.items()]


def classify(responses: DataFrame) -> DataFrame:
    """Add each response's ``status``. A profile is complete only if all fields, including guild, are non-null."""
    is_complete = reduce(
        operator.and_, (field.isNotNull() for field in profile_columns())
    )
    return classify_responses(responses, PROFILE_SCHEMA, is_complete)


def character_profiles(responses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one flattened profile per complete response, followed by the response's ``keep`` columns."""
    return (
        parse_bodies(responses, PROFILE_SCHEMA)
        .select(*profile_columns(), *keep)
        .dropna(subset=list(PROFILE_FIELDS))
    )


def normalise_profiles(profiles: DataFrame) -> DataFrame:
    """Normalize ``name`` and ``realm`` for matching, and replace ``id`` with the character's join key."""
    name, realm = col("name"), col("realm")
    return profiles.withColumns(
        {
            "id": character_key(name, realm),
            "name": lower(name),
            "realm": realm_key(realm),
        }
    )


def clean_leaderboard(leaderboard: DataFrame) -> DataFrame:
    """Drop incomplete rows and leftover index columns, and add the character's join key as ``id``."""
    cleaned = drop_columns_containing(drop_incomplete_rows(leaderboard), "unnamed")
    return cleaned.withColumn("id", character_key(col("player"), col("realm")))


def enrich_leaderboard(profiles: DataFrame, leaderboard: DataFrame) -> DataFrame:
    """Join normalized profiles to the cleaned leaderboard on the character key."""
    return merge(profiles, leaderboard, ["id"])
