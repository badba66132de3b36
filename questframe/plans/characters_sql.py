"""DuckDB reference SQL for the character queries."""

from questframe.plans.shared_sql import (
    NEWEST_FIRST,
    successful_responses,
    elements,
    is_json_array,
    latest_responses,
    number,
)

_CHARACTER_KEY = "lower(player) || '_' || replace(lower(realm), ' ', '_')"

FETCHED_PROFILES = f"""(SELECT * FROM (
    SELECT (doc->>'id')::BIGINT AS id, doc->>'name' AS name, doc->>'$.gender.name' AS gender,
           doc->>'$.faction.name' AS faction, doc->>'$.race.name' AS race,
           doc->>'$.character_class.name' AS character_class, doc->>'$.active_spec.name' AS active_spec,
           doc->>'$.realm.slug' AS realm, doc->>'$.guild.name' AS guild, (doc->>'level')::BIGINT AS level,
           (doc->>'achievement_points')::BIGINT AS achievement_points,
           (doc->>'last_login_timestamp')::BIGINT AS last_login,
           (doc->>'average_item_level')::BIGINT AS average_item_level,
           (doc->>'equipped_item_level')::BIGINT AS equipped_item_level, fetched_at, response_id
    FROM {successful_responses("profile_responses")}) WHERE COLUMNS(*) IS NOT NULL)"""

COMPLETE_ACHIEVEMENTS = f"""(SELECT * FROM {successful_responses("achievement_responses")}
    WHERE (doc->>'total_quantity') IS NOT NULL AND (doc->>'total_points') IS NOT NULL AND {is_json_array("$.achievements")}
      AND json_array_length(doc, '$.achievements') = list_count(doc->>'$.achievements[*].id'))"""

LEADERBOARD_CLEAN = f"""
SELECT * EXCLUDE (unnamed_0, unnamed_0_1), {_CHARACTER_KEY} AS id FROM leaderboard WHERE COLUMNS(*) IS NOT NULL"""

LEADERBOARD_TOP = f"""
SELECT (row_number() OVER (ORDER BY achievement_points DESC, player, realm))::INT AS place,
       player, realm, achievement_points
FROM ({LEADERBOARD_CLEAN}) QUALIFY place <= 500"""

LEADERBOARD_TYPED = f"""
SELECT player, realm, hours_played, first_seen, last_active, {number("hours_played")} AS hours,
       CASE WHEN day::VARCHAR = first_seen AND year(day) BETWEEN 1 AND 9999 THEN day END AS first_seen_date,
       CASE WHEN strftime(instant, '%Y-%m-%d %H:%M:%S') = last_active AND year(instant) BETWEEN 1 AND 9999
            THEN instant::TIMESTAMPTZ END AS last_active_at
FROM (SELECT *, try_cast(first_seen AS DATE) AS day, try_cast(last_active AS TIMESTAMP) AS instant FROM leaderboard)"""

CHARACTER_PROFILES = (
    f"SELECT DISTINCT * EXCLUDE (fetched_at, response_id) FROM {FETCHED_PROFILES}"
)

CHARACTER_SPELLINGS = f"""
SELECT {_CHARACTER_KEY} AS id, player, realm
FROM (SELECT player, realm FROM leaderboard UNION SELECT player, realm FROM profile_responses
      UNION SELECT player, realm FROM achievement_responses)
WHERE id IS NOT NULL"""

_KEYED_PROFILES = f"""(
    SELECT *, replace(lower(realm), ' ', '_') AS realm_key, lower(name) || '_' || realm_key AS key,
           key IN (SELECT id FROM ({LEADERBOARD_CLEAN})) AS on_leaderboard
    FROM {FETCHED_PROFILES})"""

LEADERBOARD_GUILDMATES = f"""
SELECT key AS id, realm_key AS realm, guild, character_class, achievement_points, on_leaderboard,
       count(*) FILTER (on_leaderboard) OVER (PARTITION BY realm_key, guild) AS listed_members
FROM {latest_responses(_KEYED_PROFILES, "key")} QUALIFY listed_members > 0"""

LEADERBOARD_CLASS_DASHBOARD = f"""
SELECT faction, character_class, active_spec, count(*) AS characters, count(DISTINCT guild) AS guilds,
       avg(achievement_points) AS mean_achievement_points, avg(equipped_item_level) AS mean_equipped_item_level
FROM {latest_responses(_KEYED_PROFILES, "key")} WHERE on_leaderboard GROUP BY ALL"""

CHARACTER_SOURCE_ALIGNMENT = f"""
WITH board AS (SELECT {_CHARACTER_KEY} AS id, max(achievement_points) AS board_points FROM leaderboard GROUP BY 1),
profile AS (SELECT {_CHARACTER_KEY} AS id, any_value(doc->>'achievement_points' {NEWEST_FIRST})::BIGINT AS profile_points
            FROM {successful_responses("profile_responses")} GROUP BY 1),
totals AS (SELECT {_CHARACTER_KEY} AS id, any_value(doc->>'total_points' {NEWEST_FIRST})::BIGINT AS total_points
           FROM {successful_responses("achievement_responses")} GROUP BY 1)
SELECT * FROM (SELECT DISTINCT id FROM ({CHARACTER_SPELLINGS}))
LEFT JOIN board USING (id) LEFT JOIN profile USING (id) LEFT JOIN totals USING (id)"""

_LATEST_ACHIEVEMENTS = latest_responses(COMPLETE_ACHIEVEMENTS, "realm, player")

CHARACTER_ACHIEVEMENTS = f"""
SELECT realm, player, (e->>'id')::BIGINT AS achievement_id,
       CASE WHEN (e->>'$.criteria.is_completed')::BOOLEAN THEN epoch_ms((e->>'completed_timestamp')::BIGINT)::DATE END
           AS completed_on
FROM {elements(_LATEST_ACHIEVEMENTS, "$.achievements")}
QUALIFY pos = max(pos) OVER (PARTITION BY realm, player, achievement_id)"""

CHARACTER_ACHIEVEMENTS_WIDE = f"""
WITH lists AS (
    SELECT realm, player,
           list({{'id': achievement_id, 'completed': coalesce(completed_on::VARCHAR, 'none')}} ORDER BY achievement_id)
               AS entries
    FROM ({CHARACTER_ACHIEVEMENTS}) GROUP BY ALL)
SELECT realm, player, CASE WHEN doc IS NULL THEN 'error' ELSE 'ok' END AS status,
       (doc->>'total_quantity')::BIGINT AS total_achievements,
       (doc->>'total_points')::BIGINT AS total_achievement_points,
       CASE WHEN doc IS NOT NULL THEN coalesce(entries, []) END AS achievements
FROM (SELECT DISTINCT realm, player FROM achievement_responses)
LEFT JOIN {_LATEST_ACHIEVEMENTS} USING (realm, player) LEFT JOIN lists USING (realm, player)"""
