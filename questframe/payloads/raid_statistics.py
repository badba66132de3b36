"""Statistics over the latest version of each raid report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    element_at,
    explode,
    inline,
    lit,
    transform,
    when,
)

from questframe.operators.quantiles import exact_quantiles
from questframe.payloads.responses import get_latest_fields, parse_bodies
from questframe.scratch import checkpoint

_DAMAGE, _HEALING = "damage-done", "healing"

_EVENTS_SCHEMA = (
    "struct<events: array<struct<timestamp: bigint, sourceID: bigint, amount: bigint>>>"
)
_ROSTER_SCHEMA = """struct<
    fights: array<struct<name: string, start_time: bigint, end_time: bigint>>,
    friendlies: array<struct<id: bigint, name: string, server: string>>>"""
_ATTEMPTS_SCHEMA = """struct<fights: array<struct<
    boss: bigint, difficulty: bigint, start_time: bigint, end_time: bigint, kill: boolean>>>"""


def fight_player_performance(responses: DataFrame) -> DataFrame:
    """Compute damage and healing per player and fight from raw raid responses.

    Reports are joined before their arrays are exploded, so the join has at most two rows per report
    regardless of the event count. Events are then matched to their own report's fights and aggregated
    within the same task.
    """
    rosters = get_latest_fields(
        parse_bodies(responses.filter(col("endpoint") == "fights"), _ROSTER_SCHEMA),
        ["report_id"],
        fights=transform("body.fights", lambda fight, pos: fight.withField("pos", pos)),
        players=F.filter("body.friendlies", lambda actor: actor["server"].isNotNull()),
    ).select(
        "report_id",
        "fights",
        col("players.id").alias("ids"),
        col("players.name").alias("names"),
    )
    event_logs = get_latest_fields(
        parse_bodies(
            responses.filter(
                (col("endpoint") == "events")
                & col("event_kind").isin(_DAMAGE, _HEALING)
            ),
            _EVENTS_SCHEMA,
        ),
        ["report_id", "event_kind"],
        events=col("body.events"),
    )
    event_time = col("event.timestamp")
    active_fights = F.filter(
        "fights",
        lambda fight: (fight["start_time"] <= event_time)
        & (event_time < fight["end_time"]),
    )
    fight_events = (
        event_logs.join(rosters, "report_id")
        .withColumn("event", explode("events"))
        .withColumn("seat", array_position("ids", col("event.sourceID")).cast("int"))
        .filter(col("seat") > 0)
        .withColumn("fight", explode(active_fights))
    )

    def sum_amount(event_kind: str) -> Column:
        return coalesce(
            F.sum(when(col("event_kind") == event_kind, col("event.amount"))), lit(0)
        )

    totals = fight_events.groupBy(
        "report_id",
        col("fight.pos").alias("fight_pos"),
        col("event.sourceID").alias("actor_id"),
        col("fight.name").alias("fight_name"),
        element_at("names", col("seat")).alias("player_name"),
        (col("fight.end_time") - col("fight.start_time")).alias("duration_ms"),
    ).agg(sum_amount(_DAMAGE).alias("damage"), sum_amount(_HEALING).alias("healing"))
    return totals.withColumn(
        "damage_per_second", col("damage") / (col("duration_ms") / 1000)
    ).drop("duration_ms")


def boss_kill_times(responses: DataFrame) -> DataFrame:
    """Compute attempts, kills and kill times per boss and difficulty from raw raid responses."""
    keys = ["boss", "difficulty"]
    parsed = parse_bodies(
        responses.filter(col("endpoint") == "fights"), _ATTEMPTS_SCHEMA
    )
    reports = get_latest_fields(parsed, ["report_id"], fights=col("body.fights"))
    fights = reports.select("report_id", inline("fights")).dropna(
        subset=[*keys, "start_time", "end_time"]
    )
    kill_ms = when(col("kill"), col("end_time") - col("start_time"))
    attempts = checkpoint(
        fights.filter(col("boss") != 0).select(
            *keys, "report_id", kill_ms.alias("kill_ms")
        )
    )
    summary = attempts.groupBy(*keys).agg(
        count_distinct("report_id").alias("reports"),
        count("*").alias("attempts"),
        count("kill_ms").alias("kills"),
        F.min("kill_ms").alias("fastest_ms"),
        avg("kill_ms").alias("mean_ms"),
    )
    medians = exact_quantiles(attempts, keys, "kill_ms", {"median_ms": 0.5})
    return summary.join(medians, keys, "left").select(
        *keys, "reports", "attempts", "kills", "fastest_ms", "median_ms", "mean_ms"
    )
