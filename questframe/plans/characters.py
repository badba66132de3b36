"""Queries on the leaderboard, character profiles and character achievements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    lit,
    max_by,
    struct,
    when,
)

from questframe.functions.numeric import parse_number
from questframe.functions.temporal import parse_date, parse_instant
from questframe.functions.text import character_key
from questframe.jobs.achievement_matrix import build_achievement_matrix
from questframe.operators.cleaning import drop_incomplete_rows
from questframe.operators.combining import align_columns, lookup_join, union_distinct
from questframe.operators.json_parsing import with_parsed_json
from questframe.operators.ordering import top_n_rows, latest_per_key
from questframe.payloads import achievements, profiles
from questframe.payloads.responses import FETCH_ORDER
from questframe.scratch import checkpoint
from questframe.sources.tables import get_output_path, read_table, get_table_path

TOP_N = 500


def leaderboard_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete rows and leftover index columns from the leaderboard, and add the character key."""
    return profiles.clean_leaderboard(read_table(spark, data_dir, "leaderboard"))


def leaderboard_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 500 complete leaderboard rows by achievement points."""
    leaderboard_df = drop_incomplete_rows(read_table(spark, data_dir, "leaderboard"))
    top_df = top_n_rows(
        leaderboard_df, [desc("achievement_points"), "player", "realm"], TOP_N
    )
    return top_df.select("place", "player", "realm", "achievement_points")


def leaderboard_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboard's raw strings with their parsed numbers, dates and timestamps (null if invalid)."""
    return read_table(spark, data_dir, "leaderboard").select(
        "player",
        "realm",
        "hours_played",
        "first_seen",
        "last_active",
        parse_number(col("hours_played")).alias("hours"),
        parse_date(col("first_seen")).alias("first_seen_date"),
        parse_instant(col("last_active")).alias("last_active_at"),
    )


def character_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and deduplicate the complete profiles from all fetched responses."""
    return profiles.character_profiles(
        read_table(spark, data_dir, "profile_responses")
    ).distinct()


def character_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct spelling of a character's name and realm across all sources, with its character key."""
    source_tables = ("leaderboard", "profile_responses", "achievement_responses")
    return union_distinct(
        _load_with_character_key(spark, data_dir, table).select("id", "player", "realm")
        for table in source_tables
    )


def leaderboard_class_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest profiles of leaderboard characters by faction, class and specialisation."""
    profile_cols = [
        "faction",
        "character_class",
        "active_spec",
        "guild",
        "achievement_points",
        "equipped_item_level",
    ]
    leaderboard_ids_df = leaderboard_clean(spark, data_dir).select("id").distinct()
    return (
        _load_latest_profiles(spark, data_dir, profile_cols)
        .join(leaderboard_ids_df, "id")
        .groupBy("faction", "character_class", "active_spec")
        .agg(
            count("*").alias("characters"),
            count_distinct("guild").alias("guilds"),
            avg("achievement_points").alias("mean_achievement_points"),
            avg("equipped_item_level").alias("mean_equipped_item_level"),
        )
    )


def leaderboard_guildmates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest profiles in guilds with leaderboard members, with each guild's count of those members."""
    guild_keys = ["realm", "guild"]
    leaderboard_ids_df = (
        leaderboard_clean(spark, data_dir)
        .select("id", lit(True).alias("on_leaderboard"))
        .distinct()
    )
    profiles_df = _load_latest_profiles(
        spark, data_dir, [*guild_keys, "character_class", "achievement_points"]
    )
    flagged_df = checkpoint(
        profiles_df.join(leaderboard_ids_df, "id", "left").fillna(
            {"on_leaderboard": False}
        )
    )
    guild_counts_df = (
        flagged_df.filter("on_leaderboard")
        .groupBy(*guild_keys)
        .agg(count("*").alias("listed_members"))
    )
    return lookup_join(flagged_df, guild_counts_df, guild_keys, spread_by=["id"])


def character_source_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each character's achievement points from the three sources, one column each (null if missing)."""

    def get_latest_points(table: str, json_field: str, output_col: str) -> DataFrame:
        successful_payload = when(col("status_code") == 200, col("payload"))
        parsed_df = with_parsed_json(
            _load_with_character_key(spark, data_dir, table),
            successful_payload,
            f"struct<{json_field}: bigint>",
        )
        points = col(f"body.{json_field}")
        return parsed_df.groupBy("id").agg(
            max_by(points, when(points.isNotNull(), struct(*FETCH_ORDER))).alias(
                output_col
            )
        )

    leaderboard_points_df = (
        _load_with_character_key(spark, data_dir, "leaderboard")
        .groupBy("id")
        .agg(F.max("achievement_points").alias("board_points"))
    )
    profile_points_df = get_latest_points(
        "profile_responses", "achievement_points", "profile_points"
    )
    total_points_df = get_latest_points(
        "achievement_responses", "total_points", "total_points"
    )
    return align_columns(
        [leaderboard_points_df, profile_points_df, total_points_df], ["id"]
    )


def character_achievements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per character and listed achievement, with the completion date if there is one."""
    characters_df = achievements.character_achievements(
        read_table(spark, data_dir, "achievement_responses")
    )
    return achievements.achievements_to_long(characters_df)


def character_achievements_wide(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each character's totals and achievements, and write a wide table with one column per achievement."""
    responses_path = get_table_path(data_dir, "achievement_responses")
    return build_achievement_matrix(
        spark, responses_path, get_output_path(spark, output, "achievements")
    )


def _load_latest_profiles(
    spark: SparkSession, data_dir: str, columns: list[str]
) -> DataFrame:
    profiles_df = profiles.character_profiles(
        read_table(spark, data_dir, "profile_responses"), keep=FETCH_ORDER
    )
    normalised_df = profiles.normalise_profiles(profiles_df).select(
        "id", *FETCH_ORDER, *columns
    )
    return latest_per_key(normalised_df, ["id"], FETCH_ORDER).drop(*FETCH_ORDER)


def _load_with_character_key(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    df = read_table(spark, data_dir, table).dropna(subset=["player", "realm"])
    return df.withColumn("id", character_key(col("player"), col("realm")))
