"""Flatteners for the eleven game platform endpoints.

Each flattener takes the raw responses of its endpoint and returns one row per record, with
``response_id``, ``app_id`` and ``user_id`` as the first columns. None of them triggers a shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    format_string,
    lit,
    schema_of_variant,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)

from questframe.functions.numeric import parse_integer
from questframe.functions.temporal import (
    epoch_seconds_to_timestamp,
    format_utc_timestamp,
)
from questframe.functions.text import markup_to_html
from questframe.operators.json_parsing import cast_variant_strict
from questframe.payloads.responses import (
    classify_responses,
    explode_with_position,
    parse_bodies,
)

REQUEST_COLUMNS = ("response_id", "app_id", "user_id")

_GAMES_SCHEMA = "array<struct<appid: bigint, name: string, playtime_2weeks: bigint, playtime_forever: bigint>>"

BODY_SCHEMAS = {
    "news": """struct<appnews: struct<newsitems: array<struct<
        appid: bigint, gid: string, title: string, url: string, author: string, feedlabel: string,
        feedname: string, feed_type: bigint, date: bigint, contents: string>>>>""",
    "global_achievements": """struct<achievementpercentages: struct<
        achievements: array<struct<name: string, percent: variant>>>>""",
    "global_stats": "struct<response: struct<globalstats: map<string, struct<total: string>>, result: bigint>>",
    "game_schema": """struct<game: struct<gameName: string, gameVersion: string,
        availableGameStats: map<string, array<struct<
            name: string, displayName: string, defaultvalue: bigint, hidden: bigint, description: string>>>>>""",
    "summaries": "struct<response: struct<players: array<map<string, variant>>>>",
    "friends": """struct<friendslist: struct<
        friends: array<struct<steamid: string, relationship: string, friend_since: bigint>>>>""",
    "achievements": """struct<playerstats: struct<
        error: string, achievements: array<struct<apiname: string, achieved: bigint, unlocktime: bigint>>>>""",
    "user_stats": "struct<playerstats: struct<error: string, stats: array<struct<name: string, value: double>>>>",
    "recent_games": f"struct<response: struct<games: {_GAMES_SCHEMA}>>",
    "shared_games": "struct<response: map<string, variant>>",
    "bans": """struct<players: array<struct<
        SteamId: string, CommunityBanned: boolean, VACBanned: boolean, NumberOfVACBans: bigint,
        DaysSinceLastBan: bigint, EconomyBan: string>>>""",
}

# Maps the label of each line under a news item's title to its source column.
NEWS_HEADER_LINES = {
    "Author": "author",
    "App ID": "appid",
    "Date": "published_at",
    "ID": "gid",
    "URL": "url",
    "Feed Label": "feedlabel",
    "Feed Name": "feedname",
    "Feed Type": "feed_type",
}


def classify(responses: DataFrame) -> DataFrame:
    """Add each response's ``status``. Any non-empty JSON object counts as complete."""
    has_fields = col("payload").rlike(r'\A\s*\{\s*"')
    is_private = col("body.playerstats.error").isNotNull()
    return classify_responses(
        responses, "struct<playerstats: struct<error: string>>", has_fields, is_private
    )


def game_news(responses: DataFrame) -> DataFrame:
    """Return one row per news item."""
    items = _explode_records(
        parse_bodies(responses, BODY_SCHEMAS["news"]), "body.appnews.newsitems"
    )
    return items.withColumn(
        "date", epoch_seconds_to_timestamp(col("date"))
    ).withColumnRenamed("date", "published_at")


def render_news(news: DataFrame) -> DataFrame:
    """Replace ``contents`` in :func:`game_news` output with ``header_html`` and ``body_html``. Neither is HTML-escaped."""

    def format_field(name: str) -> Column:
        text = (
            format_utc_timestamp(col(name))
            if name == "published_at"
            else col(name).cast("string")
        )
        return coalesce(text, lit(""))

    template = "<h1>%s</h1><br>" + "".join(
        f"<strong>{label}: </strong>%s<br>" for label in NEWS_HEADER_LINES
    )
    header_html = format_string(
        template, *map(format_field, ["title", *NEWS_HEADER_LINES.values()])
    )
    body_html = concat(lit("<br>"), markup_to_html(col("contents")), lit("<hr><br>"))
    return news.withColumns({"header_html": header_html, "body_html": body_html}).drop(
        "contents"
    )


def achievement_percentages() -> Column:
    """Extract an array of ``(achievement, percent)`` from ``body``. ``percent`` is null unless it is a JSON number."""

    def parse_achievement(element: Column) -> Column:
        percent = to_json(element["percent"]).try_cast("double")
        return struct(element["name"].alias("achievement"), percent.alias("percent"))

    return transform("body.achievementpercentages.achievements", parse_achievement)


def global_achievements(responses: DataFrame) -> DataFrame:
    """Return one row per achievement with the percentage of players who have unlocked it."""
    return _explode_records(
        parse_bodies(responses, BODY_SCHEMAS["global_achievements"]),
        achievement_percentages(),
    )


def global_game_stats(responses: DataFrame) -> DataFrame:
    """Return one row per global statistic of a game."""
    stats = parse_bodies(responses, BODY_SCHEMAS["global_stats"]).select(
        *REQUEST_COLUMNS,
        "body.response.result",
        explode("body.response.globalstats").alias("stat", "record"),
    )
    return stats.select(
        *REQUEST_COLUMNS,
        "stat",
        parse_integer(col("record.total")).alias("total"),
        "result",
    )


def game_schema(responses: DataFrame) -> DataFrame:
    """Return one row per entry in each section of a game's statistic and achievement definitions."""
    sections = parse_bodies(responses, BODY_SCHEMAS["game_schema"]).select(
        *REQUEST_COLUMNS,
        col("body.game.gameName").alias("game_name"),
        col("body.game.gameVersion").alias("game_version"),
        explode("body.game.availableGameStats").alias("section", "entries"),
    )
    entries = _explode_records(
        sections, "entries", "game_name", "game_version", "section"
    )
    return entries.withColumnsRenamed(
        {"displayName": "display_name", "defaultvalue": "default_value"}
    )


def player_summaries(responses: DataFrame) -> DataFrame:
    """Return one row per player. Fields vary, so ``attributes`` maps each name to a string, or to null if nested."""

    def scalar_to_string(_: Column, value: Column) -> Column:
        return when(
            ~schema_of_variant(value).rlike("^(ARRAY|OBJECT)"), value.try_cast("string")
        )

    players = explode_with_position(
        parse_bodies(responses, BODY_SCHEMAS["summaries"]),
        "body.response.players",
        REQUEST_COLUMNS,
    )
    return players.select(
        *REQUEST_COLUMNS,
        "pos",
        transform_values("element", scalar_to_string).alias("attributes"),
    )


def player_friends(responses: DataFrame) -> DataFrame:
    """Return one directed edge per listed friend."""
    return _explode_records(
        parse_bodies(responses, BODY_SCHEMAS["friends"]), "body.friendslist.friends"
    ).select(
        *REQUEST_COLUMNS,
        "pos",
        parse_integer(col("steamid")).alias("friend_id"),
        "relationship",
        epoch_seconds_to_timestamp(col("friend_since")).alias("friend_since"),
    )


def player_achievements(responses: DataFrame) -> DataFrame:
    """Return one row per achievement of a user in a game, locked or unlocked. Private profiles are skipped."""
    achievements = _explode_records(
        _parse_public_bodies(responses, "achievements"), "body.playerstats.achievements"
    )
    return achievements.withColumn(
        "unlocked_at", epoch_seconds_to_timestamp(col("unlocktime"))
    ).drop("unlocktime")


def user_stats(responses: DataFrame) -> DataFrame:
    """Return one row per statistic of a user in a game. Private profiles are skipped."""
    return _explode_records(
        _parse_public_bodies(responses, "user_stats"), "body.playerstats.stats"
    )


def recent_games(responses: DataFrame) -> DataFrame:
    """Return one row per recently played game."""
    parsed = parse_bodies(responses, BODY_SCHEMAS["recent_games"])
    return _explode_records(
        parsed.withColumn("list_name", lit("games")), "body.response.games", "list_name"
    )


def shared_games(responses: DataFrame) -> DataFrame:
    """Return one row per game in any array of the response, with the array's field name in ``list_name``."""
    parsed = parse_bodies(responses, BODY_SCHEMAS["shared_games"])
    response_fields = parsed.select(
        *REQUEST_COLUMNS, explode("body.response").alias("list_name", "member")
    )
    return _explode_records(
        response_fields, cast_variant_strict("member", _GAMES_SCHEMA), "list_name"
    )


def player_bans(responses: DataFrame) -> DataFrame:
    """Return the requested user's ban record, which is the first element of ``players``."""
    return _explode_records(
        parse_bodies(responses, BODY_SCHEMAS["bans"]), F.slice("body.players", 1, 1)
    ).select(
        *REQUEST_COLUMNS,
        col("SteamId").alias("listed_id"),
        col("CommunityBanned").alias("community_banned"),
        col("VACBanned").alias("vac_banned"),
        col("NumberOfVACBans").alias("vac_bans"),
        col("DaysSinceLastBan").alias("days_since_last_ban"),
        col("EconomyBan").alias("economy_ban"),
    )


def _parse_public_bodies(responses: DataFrame, endpoint: str) -> DataFrame:
    return parse_bodies(responses, BODY_SCHEMAS[endpoint]).filter(
        col("body.playerstats.error").isNull()
    )


def _explode_records(
    parsed: DataFrame, array_column: Column | str, *keep: str
) -> DataFrame:
    return explode_with_position(
        parsed, array_column, [*REQUEST_COLUMNS, *keep]
    ).select(*REQUEST_COLUMNS, *keep, "pos", "element.*")


FLATTENERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "news": game_news,
    "global_achievements": global_achievements,
    "global_stats": global_game_stats,
    "game_schema": game_schema,
    "summaries": player_summaries,
    "friends": player_friends,
    "achievements": player_achievements,
    "user_stats": user_stats,
    "recent_games": recent_games,
    "shared_games": shared_games,
    "bans": player_bans,
}
