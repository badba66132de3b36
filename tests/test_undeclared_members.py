"""Tests for responses that deviate from their declared schema, and for the multi-endpoint player overview."""

import json

from questframe.jobs import raid_extract
from questframe.jobs.player_overview import publish_player_overview
from questframe.payloads import game_platform
from questframe.scratch import unique_name
from tests.helpers import create_raw_df, response, collect_tuples


def test_shared_games_enforce_same_types_as_recent_games(spark):
    games = [
        {"appid": 2.7, "name": "a", "playtime_2weeks": True, "playtime_forever": "5"},
        {"appid": 3, "name": 4},
    ]
    responses_df = create_raw_df(
        spark,
        "platform_responses",
        [response(1, {"response": {"total_count": 2, "games": games}})],
    )
    shared_rows = collect_tuples(game_platform.shared_games(responses_df))
    assert shared_rows == collect_tuples(game_platform.recent_games(responses_df))
    assert [row[-4:] for row in shared_rows] == [
        (None, "a", None, None),
        (3, "4", None, None),
    ]


def test_raid_extract_preserves_undeclared_fields(spark, tmp_path):
    # Casting this event's three numbers to strings adds as many JSON bytes as dropping the undeclared field z removes.
    nonconforming_event = {"type": 1, "ability": {"name": 2, "abilityIcon": 3}, "z": 9}
    conforming_event = {
        "type": "cast",
        "sourceID": 1,
        "source": {"name": "é", "id": 1},
        "x": 2,
        "ability": {"name": "a"},
    }
    actors = [
        {"name": "a", "id": 1, "fights": [{"id": 1}]},
        {"id": 2, "rank": "officer", "fights": []},
    ]
    responses = [
        response(1, [{"id": "r"}], endpoint="reports"),
        response(
            2,
            {"events": [nonconforming_event, conforming_event]},
            endpoint="events",
            report_id="r",
            event_kind="casts",
        ),
        response(
            3,
            {"fights": [], "friendlies": actors, "enemies": actors},
            endpoint="fights",
            report_id="r",
        ),
    ]
    create_raw_df(spark, "raid_responses", responses).write.parquet(
        f"{tmp_path}/landed"
    )
    raid_extract.extract_raid_logs(spark, f"{tmp_path}/landed", f"{tmp_path}/saved")

    def read_raw_payloads(table_name):
        df = (
            raid_extract.open_dataset_table(spark, f"{tmp_path}/saved", table_name)
            .read()
            .select("pos", "as_received")
        )
        return [raw_json and json.loads(raw_json) for _, raw_json in collect_tuples(df)]

    assert read_raw_payloads("events") == [nonconforming_event, None]
    assert (
        read_raw_payloads("players")
        == read_raw_payloads("enemies")
        == [None, {"id": 2, "rank": "officer"}]
    )


def test_player_overview_uses_only_latest_responses_for_requested_user(spark, tmp_path):
    def build_friends_payload(*steam_ids):
        return {
            "friendslist": {
                "friends": [{"steamid": steam_id} for steam_id in steam_ids]
            }
        }

    def build_achievements_payload(*names):
        return {
            "playerstats": {
                "achievements": [
                    {"apiname": name, "achieved": int(name != "no")} for name in names
                ]
            }
        }

    players = [
        {"steamid": "01", "personaname": "other"},
        {"steamid": "1", "personaname": " Me "},
    ]
    api_calls = [
        ("summaries", 1, None, {"response": {"players": players}}),
        (
            "bans",
            1,
            None,
            {
                "players": [
                    {"SteamId": "2", "VACBanned": True},
                    {"SteamId": "1", "VACBanned": True},
                ]
            },
        ),
        ("bans", 2, None, {"players": [{"SteamId": "2", "VACBanned": True}]}),
        ("friends", 1, None, build_friends_payload("2", "2", "02", "1", None)),
        *[
            ("friends", 2, None, body)
            for body in (build_friends_payload("2"), build_friends_payload(), {})
        ],
        (
            "recent_games",
            1,
            None,
            {"response": {"games": [{"playtime_2weeks": 4}] * 2 + [{}]}},
        ),
        ("recent_games", 2, None, {"response": {"games": []}}),
        *[
            (
                "achievements",
                1,
                app_id,
                build_achievements_payload("a", "a", "A", "no", None),
            )
            for app_id in (7, 7, 8, None)
        ],
        ("bans", 3, None, "<html>"),
        ("friends", None, None, build_friends_payload("2")),
    ]
    responses = [
        response(response_id, body, endpoint=endpoint, user_id=user_id, app_id=app_id)
        for response_id, (endpoint, user_id, app_id, body) in enumerate(api_calls)
    ]
    create_raw_df(spark, "platform_responses", responses * 2).write.parquet(
        f"{tmp_path}/landed"
    )
    table_name = unique_name("overview")
    for _ in range(2):
        publish_player_overview(
            spark, f"{tmp_path}/landed", f"{tmp_path}/overview", table_name
        )
    assert collect_tuples(spark.table(table_name)) == [
        (1, " Me ", None, 3, 1, 3, 8, 4),
        (2, None, True, 0, 0, 0, 0, None),
        (3, None, None, None, None, None, None, None),
    ]
