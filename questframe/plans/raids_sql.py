"""DuckDB reference SQL for the raid queries."""

from questframe.plans.shared_sql import (
    successful_responses,
    elements,
    is_json_array,
    latest_responses,
    members,
)

_FIGHT_RESPONSES = successful_responses("raid_responses", "endpoint = 'fights'")
_EVENT_RESPONSES = successful_responses("raid_responses", "endpoint = 'events'")
_HAS_FIGHTS = f"report_id IS NOT NULL AND {is_json_array('$.fights')}"
_HAS_ROSTER = f"{_HAS_FIGHTS} AND {is_json_array('$.friendlies')}"

LATEST_EVENT_LISTS = latest_responses(
    _EVENT_RESPONSES,
    "report_id, event_kind",
    f"report_id IS NOT NULL AND event_kind IS NOT NULL AND {is_json_array('$.events')}",
)


def _request_name(column: str) -> str:
    title_case_expr = "CASE WHEN word = 'of' AND place > 1 THEN word ELSE upper(word[1]) || word[2:] END"
    return f"array_to_string(list_transform(string_split({column}, ' '), lambda word, place: {title_case_expr}), '%20')"


def _format_time_of_day(millis: str, pattern: str) -> str:
    return f"strftime(epoch_ms((({millis}) % 86400000 + 86400000) % 86400000), '{pattern}')"


GUILD_REQUEST_NAMES = f"""
SELECT *, {_request_name("guild")} AS guild_name, {_request_name("guild_server")} AS server_name
FROM (SELECT DISTINCT guild, guild_server FROM raid_responses)"""

GUILD_REPORTS = f"""
SELECT response_id, pos, guild, guild_server, e->>'id' AS report_id, e->>'title' AS title, e->>'owner' AS owner,
       (e->>'zone')::BIGINT AS zone, epoch_ms((e->>'start')::BIGINT)::DATE AS start_date,
       epoch_ms((e->>'end')::BIGINT)::DATE AS end_date
FROM {elements(successful_responses("raid_responses", "endpoint = 'reports'"), "$")}"""

REPORT_FIGHTS = f"""
SELECT response_id, pos, report_id, (e->>'id')::BIGINT AS fight_id, (e->>'boss')::BIGINT AS boss,
       (e->>'originalBoss')::BIGINT AS original_boss, e->>'name' AS name,
       {_format_time_of_day("began", "%H:%M:%S")} AS start_time, {_format_time_of_day("ended", "%H:%M:%S")} AS end_time,
       ended - began AS duration_ms, {_format_time_of_day("ended - began", "%HH:%MM:%SS")} AS time_to_kill,
       (e->>'size')::BIGINT AS size, (e->>'difficulty')::BIGINT AS difficulty, (e->>'kill')::BOOLEAN AS kill,
       (e->>'partial')::BIGINT AS partial, (e->>'bossPercentage')::BIGINT AS boss_percentage,
       (e->>'fightPercentage')::BIGINT AS fight_percentage,
       (e->>'lastPhaseForPercentageDisplay')::BIGINT AS last_phase_for_percentage_display,
       (e->>'hasWorldBuffs')::BOOLEAN AS has_world_buffs
FROM (SELECT *, (e->>'start_time')::BIGINT AS began, (e->>'end_time')::BIGINT AS ended
      FROM {elements(_FIGHT_RESPONSES, "$.fights")})"""

_ACTOR_COLUMNS = """response_id, pos, report_id, (e->>'id')::BIGINT AS actor_id, (e->>'guid')::BIGINT AS guid,
    e->>'name' AS name, e->>'type' AS actor_type, e->>'icon' AS icon"""

REPORT_PLAYERS = f"""
SELECT * FROM (SELECT {_ACTOR_COLUMNS}, e->>'server' AS server FROM {elements(_FIGHT_RESPONSES, "$.friendlies")})
WHERE COLUMNS(* EXCLUDE (report_id)) IS NOT NULL"""

REPORT_ENEMIES = (
    f"SELECT {_ACTOR_COLUMNS} FROM {elements(_FIGHT_RESPONSES, '$.enemies')}"
)

REPORT_EVENTS = f"""
SELECT response_id, pos, report_id, event_kind, (e->>'timestamp')::BIGINT AS timestamp_ms, e->>'type' AS event_type,
       (e->>'sourceID')::BIGINT AS source_id, (e->>'sourceIsFriendly')::BOOLEAN AS source_is_friendly,
       (e->>'targetID')::BIGINT AS target_id, (e->>'targetIsFriendly')::BOOLEAN AS target_is_friendly,
       e->>'$.ability.name' AS ability_name, (e->>'$.ability.guid')::BIGINT AS ability_guid,
       (e->>'$.ability.type')::BIGINT AS ability_type, e->>'$.ability.abilityIcon' AS ability_icon,
       e->>'$.source.name' AS source_name, (e->>'$.source.guid')::BIGINT AS source_guid,
       (e->>'amount')::BIGINT AS amount, (e->>'mitigated')::BIGINT AS mitigated,
       (e->>'unmitigatedAmount')::BIGINT AS unmitigated_amount, (e->>'hitType')::BIGINT AS hit_type,
       (e->>'resourceChange')::BIGINT AS resource_change, (e->>'resourceActor')::BIGINT AS resource_actor,
       json_transform(e->'classResources', '[{{"amount": "BIGINT", "max": "BIGINT", "type": "BIGINT"}}]')
           AS class_resources,
       (e->>'hitPoints')::BIGINT AS hit_points, (e->>'maxHitPoints')::BIGINT AS max_hit_points,
       (e->>'attackPower')::BIGINT AS attack_power, (e->>'spellPower')::BIGINT AS spell_power,
       (e->>'armor')::BIGINT AS armor, (e->>'itemLevel')::BIGINT AS item_level, (e->>'mapID')::BIGINT AS map_id,
       (e->>'x')::BIGINT AS x, (e->>'y')::BIGINT AS y, (e->>'facing')::BIGINT AS facing
FROM {elements(_EVENT_RESPONSES, "$.events")}"""

FIGHT_PLAYER_PERFORMANCE = f"""
WITH rosters AS {latest_responses(_FIGHT_RESPONSES, "report_id", _HAS_ROSTER)},
fights AS (
    SELECT report_id, pos AS fight_pos, e->>'name' AS fight_name, (e->>'start_time')::BIGINT AS began,
           (e->>'end_time')::BIGINT AS ended
    FROM {elements("rosters", "$.fights")}),
players AS (
    SELECT report_id, (e->>'id')::BIGINT AS actor_id, first(e->>'name' ORDER BY pos) AS player_name
    FROM {elements("rosters", "$.friendlies")} WHERE (e->>'server') IS NOT NULL GROUP BY 1, 2),
hits AS (
    SELECT report_id, event_kind, (e->>'sourceID')::BIGINT AS actor_id, (e->>'timestamp')::BIGINT AS moment,
           (e->>'amount')::BIGINT AS amount
    FROM {elements(LATEST_EVENT_LISTS, "$.events")} WHERE event_kind IN ('damage-done', 'healing'))
SELECT report_id, fight_pos, actor_id, fight_name, player_name,
       coalesce(sum(amount) FILTER (event_kind = 'damage-done'), 0)::BIGINT AS damage,
       coalesce(sum(amount) FILTER (event_kind = 'healing'), 0)::BIGINT AS healing,
       damage / ((ended - began) / 1000) AS damage_per_second
FROM hits JOIN players USING (report_id, actor_id) JOIN fights USING (report_id)
WHERE began <= moment AND moment < ended
GROUP BY report_id, fight_pos, actor_id, fight_name, player_name, began, ended"""

BOSS_KILL_TIMES = f"""
SELECT boss, difficulty, count(DISTINCT report_id) AS reports, count(*) AS attempts, count(*) FILTER (kill) AS kills,
       min(duration_ms) FILTER (kill) AS fastest_ms, median(duration_ms::DOUBLE) FILTER (kill) AS median_ms,
       avg(duration_ms) FILTER (kill) AS mean_ms
FROM ({REPORT_FIGHTS})
WHERE response_id IN (SELECT response_id FROM {latest_responses(_FIGHT_RESPONSES, "report_id", _HAS_FIGHTS)})
  AND boss <> 0 AND difficulty IS NOT NULL AND duration_ms IS NOT NULL
GROUP BY ALL"""

RAID_LOG_EXTRACT = f"""
WITH rosters AS {latest_responses(_FIGHT_RESPONSES, "report_id", f"{_HAS_ROSTER} AND {is_json_array('$.enemies')}")}
SELECT report_id, dataset, json_array_length(list)::BIGINT AS row_count
FROM (SELECT report_id, 'fights' AS dataset, doc->'fights' AS list FROM rosters
      UNION ALL SELECT report_id, 'players', doc->'friendlies' FROM rosters
      UNION ALL SELECT report_id, 'enemies', doc->'enemies' FROM rosters
      UNION ALL SELECT report_id, 'events_' || event_kind, doc->'events' FROM {LATEST_EVENT_LISTS})
WHERE report_id IN (SELECT report_id FROM ({GUILD_REPORTS}))"""

_HAS_ACTORS = f"report_id IS NOT NULL AND {is_json_array('$.friendlies')} AND {is_json_array('$.enemies')}"

RAID_ACTOR_ARCHIVE = " UNION ALL ".join(
    f"""SELECT report_id, '{dataset}' AS dataset, pos, key AS member, response_id, cells.member->>'$' AS member_value
    FROM {members(elements(latest_responses(_FIGHT_RESPONSES, "report_id", _HAS_ACTORS), path), "e")} cells
    WHERE json_type(e) = 'OBJECT' AND key <> 'fights' AND member_value <> ''"""
    for dataset, path in (("players", "$.friendlies"), ("enemies", "$.enemies"))
)

CSV_SINGLE_FILE = """
SELECT row_number() OVER (ORDER BY response_id) - 1 AS record_no, response_id,
       nullif(nullif(endpoint, ''), 'NA') AS endpoint, nullif(nullif(guild, ''), 'NA') AS guild,
       nullif(nullif(guild_server, ''), 'NA') AS guild_server, nullif(nullif(report_id, ''), 'NA') AS report_id,
       nullif(nullif(event_kind, ''), 'NA') AS event_kind, fetched_at, status_code,
       nullif(nullif(payload, ''), 'NA') AS payload
FROM raid_responses"""
