"""Publish one row per platform player, built from the latest responses of five endpoints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    col,
    explode,
    get,
    lit,
    size,
    struct,
    try_add,
    when,
)

from questframe.operators.combining import Lookup, union_by_name
from questframe.payloads.game_platform import BODY_SCHEMAS
from questframe.payloads.responses import get_latest_fields, parse_bodies
from questframe.scratch import ScratchSpace
from questframe.sources.tables import read_raw_table
from questframe.sources.versioned_table import VersionedTable

_PLAYER_SUMMARIES_SCHEMA = "struct<response: struct<players: array<struct<steamid: string, personaname: string>>>>"
_COUNT_COLUMNS = (
    "friends",
    "banned_friends",
    "recent_games",
    "recent_playtime",
    "unlocked",
)


def publish_player_overview(
    spark: SparkSession, responses: str, output: str, table: str = "player_overview"
) -> DataFrame:
    """Publish each player's name, ban status, friends, recent games and unlocked achievements as a row of ``table``.

    ``responses`` is the path to the raw platform responses, and ``output`` is the table location. A rerun overwrites
    the table's rows. Every requested user gets a row. An endpoint's columns are null if it never returned a valid
    response, and summary or ban records whose id does not match the requested user are ignored.
    """
    overview = VersionedTable(spark, table, output)
    with ScratchSpace(spark) as scratch:
        overview.publish(
            _aggregate_overview(
                read_raw_table(spark, responses, "platform_responses"), scratch
            )
        )
    return overview.read()


def _aggregate_overview(responses: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Reduce each endpoint to a few values per user, then union the results and aggregate to one row per user."""
    user_responses = responses.filter(col("user_id").isNotNull())
    items = col("listed")
    user_id = col("user_id").cast("string")

    def summarise_latest(
        endpoint: str, path: str, keys: tuple[str, ...] = ("user_id",), **values: Column
    ) -> DataFrame:
        schema = (
            _PLAYER_SUMMARIES_SCHEMA
            if endpoint == "summaries"
            else BODY_SCHEMAS[endpoint]
        )
        parsed = parse_bodies(
            user_responses.filter(col("endpoint") == endpoint), schema
        )
        summary = when(
            items.isNotNull(),
            struct(*[value.alias(name) for name, value in values.items()]),
        )
        latest = get_latest_fields(
            parsed.withColumn("listed", col(f"body.{path}")), keys, summary=summary
        )
        return latest.select("user_id", "summary.*")

    user_summary = get(F.filter(items, lambda player: player["steamid"] == user_id), 0)
    names = summarise_latest(
        "summaries", "response.players", persona_name=user_summary["personaname"]
    )

    ban_record = get(items, 0)
    bans = summarise_latest(
        "bans",
        "players",
        vac_banned=when(ban_record["SteamId"] == user_id, ban_record["VACBanned"]),
    )
    bans = scratch.store(bans, "bans")

    friend_lists = scratch.store(
        summarise_latest(
            "friends", "friendslist.friends", ids=_distinct_non_null(items["steamid"])
        ),
        "friends",
    )
    friend_counts = friend_lists.select(
        "user_id", size("ids").alias("friends"), lit(0).alias("banned_friends")
    )
    banned_lookup = Lookup(
        bans.filter("vac_banned").select(user_id.alias("friend")),
        ["friend"],
        stored=True,
    )
    matched = banned_lookup.join(
        friend_lists.select("user_id", explode("ids").alias("friend")),
        spread_by=["user_id"],
    )
    banned_friends = matched.select("user_id", lit(1).alias("banned_friends"))

    playtime_minutes = aggregate(
        array_compact(items["playtime_2weeks"]), lit(0).cast("bigint"), try_add
    )
    games = summarise_latest(
        "recent_games",
        "response.games",
        recent_games=size(items),
        recent_playtime=playtime_minutes,
    )

    achieved = _distinct_non_null(
        F.filter(items, lambda entry: entry["achieved"] == 1)["apiname"]
    )
    unlocks = summarise_latest(
        "achievements",
        "playerstats.achievements",
        ("user_id", "app_id"),
        unlocked=size(achieved),
    )

    combined = union_by_name(
        [
            user_responses.select("user_id"),
            names,
            bans,
            friend_counts,
            banned_friends,
            games,
            unlocks,
        ]
    )
    attribute_aggs = [
        F.max(name).alias(name) for name in ("persona_name", "vac_banned")
    ]
    return combined.groupBy("user_id").agg(
        *attribute_aggs, *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )


def _distinct_non_null(values: Column) -> Column:
    return array_distinct(array_compact(values))
