"""Queries on the game platform's API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode, inline, lit

from questframe.jobs.platform_extract import extract_platform
from questframe.jobs.player_overview import publish_player_overview
from questframe.operators.combining import lookup_join
from questframe.operators.ordering import top_n_rows
from questframe.payloads import game_platform
from questframe.payloads.field_census import field_census
from questframe.payloads.responses import (
    get_successful_responses,
    get_latest_fields,
    parse_bodies,
)
from questframe.scratch import unique_name
from questframe.sources.tables import (
    write_output,
    get_output_path,
    read_table,
    get_table_path,
)

RAREST_UNLOCKS_LIMIT = 3


def platform_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one table per endpoint, and return each endpoint's response, rejection and record counts."""
    return extract_platform(
        spark,
        get_table_path(data_dir, "platform_responses"),
        get_output_path(spark, output, "platform"),
    )


def game_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per news item, with its contents in the original markup."""
    return _flatten_endpoint(spark, data_dir, "news").drop("app_id", "user_id")


def game_news_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each news item's metadata and BBCode-style contents as HTML."""
    return game_platform.render_news(game_news(spark, data_dir))


def global_achievements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global unlock percentage of each achievement in each game."""
    achievements_df = _flatten_endpoint(spark, data_dir, "global_achievements").dropna(
        subset="percent"
    )
    return achievements_df.select(
        "response_id", "pos", "app_id", "achievement", "percent"
    )


def global_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's global statistics, one per row."""
    return _flatten_endpoint(spark, data_dir, "global_stats").select(
        "response_id", "stat", "app_id", "total", "result"
    )


def game_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all sections of each game's statistics and achievements schema to one row per entry."""
    entry_cols = ["name", "display_name", "default_value", "hidden", "description"]
    entries_df = _flatten_endpoint(spark, data_dir, "game_schema")
    return entries_df.select(
        "response_id",
        "section",
        "pos",
        "app_id",
        "game_name",
        "game_version",
        *entry_cols
    )


def player_summary_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot player summaries to one row per player and attribute."""
    attributes = explode("attributes").alias("attribute", "attribute_value")
    exploded_df = _flatten_endpoint(spark, data_dir, "summaries").select(
        "response_id", "pos", "user_id", attributes
    )
    return exploded_df.select(
        "response_id", "pos", "attribute", "user_id", "attribute_value"
    )


def player_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return friend lists as directed edges, with each friendship's start timestamp."""
    edges_df = _flatten_endpoint(spark, data_dir, "friends")
    return edges_df.select(
        "response_id", "pos", "user_id", "friend_id", "relationship", "friend_since"
    )


def private_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the achievement requests that were denied because the user's profile is private."""
    classified_df = game_platform.classify(
        _load_responses(spark, data_dir).filter(col("endpoint") == "achievements")
    )
    return (
        classified_df.filter(col("status") == "private")
        .select(*game_platform.REQUEST_COLUMNS, "fetched_at")
        .distinct()
    )


def player_achievements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each player's achievements per game with unlock times, and write :func:`private_profiles`."""
    write_output(private_profiles(spark, data_dir), output, "private_profiles")
    achievements_df = _flatten_endpoint(spark, data_dir, "achievements")
    return achievements_df.select(
        "response_id", "pos", "user_id", "app_id", "apiname", "achieved", "unlocked_at"
    )


def recent_and_shared_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union each player's recently played games with their shared games, which may appear under any JSON key."""
    recent_df, shared_df = (
        _flatten_endpoint(spark, data_dir, endpoint).withColumn(
            "endpoint", lit(endpoint)
        )
        for endpoint in ("recent_games", "shared_games")
    )
    game_cols = ["appid", "name", "playtime_2weeks", "playtime_forever"]
    return recent_df.unionByName(shared_df).select(
        "response_id", "list_name", "pos", "endpoint", "user_id", *game_cols
    )


def player_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's ban record."""
    return _flatten_endpoint(spark, data_dir, "bans").drop("app_id")


def user_stats_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in each game's user statistics, whose schema varies by game."""
    responses_df = get_successful_responses(
        _load_responses(spark, data_dir).filter(col("app_id").isNotNull()), "user_stats"
    )
    return field_census(responses_df, ["app_id"])


def rarest_player_unlocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's three rarest unlocked achievements, ranked by global unlock percentage."""

    def parse_endpoint_responses(endpoint: str) -> DataFrame:
        responses_df = _load_responses(spark, data_dir).filter(
            col("endpoint") == endpoint
        )
        return parse_bodies(responses_df, game_platform.BODY_SCHEMAS[endpoint])

    unlocked_names = F.filter(
        "body.playerstats.achievements", lambda entry: entry["achieved"] == 1
    )["apiname"]
    user_games_df = get_latest_fields(
        parse_endpoint_responses("achievements"),
        ["user_id", "app_id"],
        names=array_distinct(unlocked_names),
    )
    unlocks_df = user_games_df.select(
        "user_id", "app_id", explode("names").alias("apiname")
    )
    games_df = get_latest_fields(
        parse_endpoint_responses("global_achievements"),
        ["app_id"],
        listed=game_platform.achievement_percentages(),
    )
    rarity_df = (
        games_df.select("app_id", inline("listed"))
        .dropna()
        .groupBy("app_id", col("achievement").alias("apiname"))
        .agg(F.min("percent").alias("percent"))
    )
    joined_df = lookup_join(
        unlocks_df, rarity_df, ["app_id", "apiname"], spread_by=["user_id"]
    )
    rarest_df = top_n_rows(
        joined_df,
        ["percent", "app_id", "apiname"],
        RAREST_UNLOCKS_LIMIT,
        keys=["user_id"],
    )
    return rarest_df.select("user_id", "place", "app_id", "apiname", "percent")


def platform_player_overview(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one row per player with their latest name, ban status, and friend, recent game and unlock totals."""
    responses_path = get_table_path(data_dir, "platform_responses")
    output_path = get_output_path(spark, output, "player_overview")
    return publish_player_overview(
        spark, responses_path, output_path, unique_name("player_overview")
    )


def _flatten_endpoint(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    return game_platform.FLATTENERS[endpoint](
        get_successful_responses(_load_responses(spark, data_dir), endpoint)
    )


def _load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "platform_responses")
