"""Raid attendance per guild and player."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    lower,
    regexp_replace,
    size,
    try_divide,
)

from questframe.operators.combining import lookup_join
from questframe.payloads.responses import get_latest_fields, parse_bodies
from questframe.scratch import checkpoint

_GUILD_KEYS = ["guild", "guild_server"]
_ROSTER_SCHEMA = """struct<
    fights: array<struct<id: bigint, boss: bigint>>,
    friendlies: array<struct<guid: bigint, name: string, server: string, fights: array<struct<id: bigint>>>>>"""


def raid_attendance(responses: DataFrame) -> DataFrame:
    """Count the reports and boss fights attended per guild and player, alongside the guild totals.

    Uses the latest version of every report the guild has ever listed. Guild and server names are normalized
    by lowercasing them and collapsing repeated spaces.
    """
    normalized_keys = [
        regexp_replace(lower(name), " +", " ").alias(name) for name in _GUILD_KEYS
    ]
    report_lists = parse_bodies(
        responses.filter(col("endpoint") == "reports"), "array<struct<id: string>>"
    )
    guild_report_ids = report_lists.select(
        *normalized_keys, explode("body.id").alias("report_id")
    ).distinct()
    rosters = get_latest_fields(
        parse_bodies(responses.filter(col("endpoint") == "fights"), _ROSTER_SCHEMA),
        ["report_id"],
        bosses=array_distinct(
            array_compact(
                F.filter("body.fights", lambda fight: fight["boss"] != 0)["id"]
            )
        ),
        players=F.filter(
            "body.friendlies",
            lambda actor: actor["guid"].isNotNull() & actor["server"].isNotNull(),
        ),
    )
    reports = checkpoint(guild_report_ids.join(rosters, "report_id"))
    guild_totals = reports.groupBy(*_GUILD_KEYS).agg(
        count("*").alias("guild_raids"),
        F.sum(size("bosses")).alias("guild_boss_fights"),
    )

    # Deduplicate fight ids because a report may list a player more than once.
    attended_fight_ids = array_distinct(
        flatten(collect_list(array_intersect("bosses", "fights.id")))
    )
    by_player_report = reports.select(
        *_GUILD_KEYS, "report_id", "bosses", inline("players")
    ).groupBy(*_GUILD_KEYS, "guid", "report_id")
    by_player = by_player_report.agg(
        F.min("name").alias("name"), size(attended_fight_ids).alias("attended")
    ).groupBy(*_GUILD_KEYS, "guid")
    player_totals = by_player.agg(
        F.min("name").alias("player_name"),
        count("*").alias("raids"),
        F.sum("attended").alias("boss_fights"),
    )
    attendance_rate = try_divide("boss_fights", "guild_boss_fights")
    return lookup_join(player_totals, guild_totals, _GUILD_KEYS, ["guid"]).withColumn(
        "attendance", attendance_rate
    )
