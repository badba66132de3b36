"""Write one wide row per character, with the completion date of every achievement."""

from pyspark.sql import DataFrame, SparkSession

from questframe.payloads.achievements import (
    achievements_to_wide,
    character_achievements,
)
from questframe.sources.tables import write_output, read_raw_table


def build_achievement_matrix(
    spark: SparkSession, responses: str, output: str
) -> DataFrame:
    """Write each character's achievements as a list and as one column per id, and return the list table.

    ``responses`` is the path to the raw achievement responses. The two tables are written to ``characters`` and
    ``matrix`` under ``output``.
    """
    raw_responses = read_raw_table(spark, responses, "achievement_responses")
    characters = write_output(
        character_achievements(raw_responses), output, "characters"
    )
    write_output(achievements_to_wide(characters), output, "matrix")
    return characters
