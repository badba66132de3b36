"""Test named queries on small synthetic datasets against hand-computed results."""

from datetime import date
from unittest.mock import Mock

import pytest

from questframe.operators import ordering
from questframe.plans import features, profiling
from questframe.sources.accounts import MEASURES
from tests.helpers import (
    NAN,
    create_df_from_columns,
    create_raw_df,
    response,
    collect_tuples,
)
from tests.payload_samples import fight, profile, make_fights_payload

MS_PER_DAY = 86_400_000


def make_player_record(player, points, **overrides):
    defaults = {
        "unnamed_0": 0,
        "unnamed_0_1": 0,
        "hours_played": "1",
        "first_seen": "x",
        "last_active": "y",
    }
    return {
        **defaults,
        "player": player,
        "realm": "Old Fen",
        "achievement_points": points,
        **overrides,
    }


def make_player_achievements_payload(*names):
    return {
        "playerstats": {
            "achievements": [
                {"apiname": name, "achieved": int(name.islower())} for name in names
            ]
        }
    }


def make_achievement_percentages_payload(*entries):
    return {
        "achievementpercentages": {
            "achievements": [
                {"name": name, "percent": percent} for name, percent in entries
            ]
        }
    }


def achievement(achievement_id, completed, day):
    return {
        "id": achievement_id,
        "criteria": {"is_completed": completed},
        "completed_timestamp": day * MS_PER_DAY,
    }


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    ana, bo, cy = ({"player": name, "realm": "old_fen"} for name in ("ÁNA", "bo", "cy"))
    totals = {"total_quantity": 2, "total_points": 30}
    achievements = [
        achievement(1, True, 1),
        achievement(2, False, 5),
        achievement(1, True, 2),
    ]
    event = {"timestamp": 9, "sourceID": 2, "ability": {"name": "Frost", "guid": 116}}
    records_by_table = {
        "leaderboard": [
            make_player_record("Ána", 5),
            make_player_record("ána", 8),
            make_player_record("Bo", 3, first_seen=None),
            make_player_record("Cy", 4),
        ],
        "profile_responses": [
            response(1, profile(achievement_points=1), hour=5, **ana),
            response(2, profile(achievement_points=200), hour=5, **ana),
            response(3, profile(achievement_points=3), hour=1, **ana),
            response(4, profile(achievement_points=4), 500, hour=9, **ana),
            response(5, profile(2, "Bo"), **bo),
            response(
                6, profile(3, "Cy", guild={"name": "Owls"}, equipped_item_level=9), **cy
            ),
        ],
        "achievement_responses": [
            response(1, {**totals, "achievements": achievements}, hour=2, **ana),
            response(
                2, {**totals, "total_points": 7, "achievements": []}, hour=1, **ana
            ),
            response(3, None, 404, **bo),
        ],
        "raid_responses": 2
        * [
            response(
                1,
                [{"id": "r", "start": MS_PER_DAY - 1, "end": MS_PER_DAY}, {}],
                endpoint="reports",
            ),
            response(2, [{"id": "failed"}], 500, endpoint="reports"),
            response(
                3,
                make_fights_payload(
                    [fight(999, 61_001), fight(MS_PER_DAY + 1000, None)]
                ),
                endpoint="fights",
                report_id="r",
            ),
            response(
                4,
                {"events": [event, event]},
                endpoint="events",
                report_id="r",
                event_kind="casts",
            ),
        ],
        "platform_responses": [
            response(
                1,
                make_player_achievements_payload(*"abcddEf"),
                hour=2,
                endpoint="achievements",
                app_id=1,
                user_id=9,
            ),
            response(
                2,
                make_player_achievements_payload("old"),
                hour=1,
                endpoint="achievements",
                app_id=1,
                user_id=9,
            ),
            response(
                3,
                make_achievement_percentages_payload(
                    ("a", 9),
                    ("c", 5),
                    ("b", 5),
                    ("d", 8),
                    ("d", 0.5),
                    ("E", 0),
                    ("f", None),
                    ("old", 0),
                ),
                endpoint="global_achievements",
                app_id=1,
            ),
        ],
    }
    dfs = {
        name: create_raw_df(spark, name, records)
        for name, records in records_by_table.items()
    }
    dfs["login_points"] = create_df_from_columns(
        spark,
        login_id=[1, 1, 2, 3, 4, 5],
        account_id=[7, 7, 7, None, 8, 8],
        lat=["-0.5", "-0.5", " -1 ", "-0.1", "10", "91"],
        lon=["-0.5", "-0.5", "-1", "-0.9", "0", "-3"],
    )
    measures = {
        **dict.fromkeys(MEASURES, [1.0, 4.0, NAN, None, 9.0]),
        "char_level": [60, 60, 60, 1, None],
    }
    dfs["player_activity"] = create_df_from_columns(
        spark, account_id=[*range(5)], engagement=[*"aaab", None], **measures
    )
    data_dir = tmp_path_factory.mktemp("tables")
    for name, df in dfs.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


ANA = "ána_old_fen"
BO = "bo_old_fen"
CY = "cy_old_fen"


def test_bar_summary_counts_finite_values_per_non_null_level(spark, tables):
    summary_df = (
        profiling.bar_summary(spark, tables)
        .filter("feature = 'gold_spent'")
        .drop("feature")
    )
    assert collect_tuples(summary_df) == [(1, 0, None, None), (60, 2, 1.0, 4.0)]


def test_drop_sparse_duplicates_shuffles_only_duplicate_rows(spark, monkeypatch):
    dedup_spy = Mock(wraps=ordering.drop_copies)
    monkeypatch.setattr(ordering, "drop_copies", dedup_spy)
    df = create_df_from_columns(
        spark, id=[*range(1000), *range(10)], payload=["text"] * 1010
    )
    assert collect_tuples(ordering.drop_sparse_duplicates(df, "id")) == [
        (i, "text") for i in range(1000)
    ]
    assert collect_tuples(dedup_spy.call_args.args[0].select("id")) == [
        (i // 2,) for i in range(20)
    ]
    assert ordering.drop_sparse_duplicates(df, "id", filter_bits=7).count() == 1000
