"""DuckDB reference SQL for the game platform queries."""

from questframe.plans.shared_sql import (
    successful_responses,
    elements,
    is_json_array,
    latest_responses,
    members,
)

_IS_PRIVATE = "(doc->>'$.playerstats.error') IS NOT NULL"


def _endpoint_responses(endpoint: str) -> str:
    return successful_responses("platform_responses", f"endpoint = '{endpoint}'")


def _parse_integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


GAME_NEWS = f"""
SELECT response_id, pos, (e->>'appid')::BIGINT AS appid, e->>'gid' AS gid, e->>'title' AS title, e->>'url' AS url,
       e->>'author' AS author, e->>'feedlabel' AS feedlabel, e->>'feedname' AS feedname,
       (e->>'feed_type')::BIGINT AS feed_type, to_timestamp((e->>'date')::BIGINT) AS published_at,
       e->>'contents' AS contents
FROM {elements(_endpoint_responses("news"), "$.appnews.newsitems")}"""

GAME_NEWS_HTML = f"""
SELECT * EXCLUDE (contents),
       concat('<h1>', title, '</h1><br><strong>Author: </strong>', author, '<br><strong>App ID: </strong>', appid,
              '<br><strong>Date: </strong>', strftime(published_at, '%Y-%m-%d %H:%M:%S+00:00'),
              '<br><strong>ID: </strong>', gid, '<br><strong>URL: </strong>', url,
              '<br><strong>Feed Label: </strong>', feedlabel, '<br><strong>Feed Name: </strong>', feedname,
              '<br><strong>Feed Type: </strong>', feed_type, '<br>') AS header_html,
       '<br>' || replace(replace(replace(translate(contents, '[]', '<>'), '<*>', '<br>* '), '<h1>', '<h3>'),
                         '</h1>', '</h3>') || '<hr><br>' AS body_html
FROM ({GAME_NEWS})"""

GLOBAL_ACHIEVEMENTS = f"""
SELECT response_id, pos, app_id, e->>'name' AS achievement, try_cast(e->>'percent' AS DOUBLE) AS percent
FROM {elements(_endpoint_responses("global_achievements"), "$.achievementpercentages.achievements")}
WHERE json_type(e, '$.percent') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"""

GLOBAL_GAME_STATS = f"""
SELECT response_id, key AS stat, app_id, {_parse_integer("(member->>'total')")} AS total,
       (doc->>'$.response.result')::BIGINT AS result
FROM {members(_endpoint_responses("global_stats"), "doc->'$.response.globalstats'")}"""

GAME_SCHEMA = f"""
SELECT response_id, key AS section, pos, app_id, doc->>'$.game.gameName' AS game_name,
       doc->>'$.game.gameVersion' AS game_version, e->>'name' AS name, e->>'displayName' AS display_name,
       (e->>'defaultvalue')::BIGINT AS default_value, (e->>'hidden')::BIGINT AS hidden, e->>'description' AS description
FROM {elements(members(_endpoint_responses("game_schema"), "doc->'$.game.availableGameStats'"), "$", "member")}"""

PLAYER_SUMMARY_ATTRIBUTES = f"""
SELECT response_id, pos, key AS attribute, user_id,
       CASE WHEN json_type(member) NOT IN ('ARRAY', 'OBJECT') THEN member->>'$' END AS attribute_value
FROM {members(elements(_endpoint_responses("summaries"), "$.response.players"), "e")}"""

PLAYER_FRIENDS = f"""
SELECT response_id, pos, user_id, {_parse_integer("(e->>'steamid')")} AS friend_id, e->>'relationship' AS relationship,
       to_timestamp((e->>'friend_since')::BIGINT) AS friend_since
FROM {elements(_endpoint_responses("friends"), "$.friendslist.friends")}"""

PRIVATE_PROFILES = f"""
SELECT response_id, app_id, user_id, fetched_at FROM {_endpoint_responses("achievements")} WHERE {_IS_PRIVATE}"""

PLAYER_ACHIEVEMENTS = f"""
SELECT response_id, pos, user_id, app_id, e->>'apiname' AS apiname, (e->>'achieved')::BIGINT AS achieved,
       to_timestamp((e->>'unlocktime')::BIGINT) AS unlocked_at
FROM {elements(_endpoint_responses("achievements"), "$.playerstats.achievements")} WHERE NOT {_IS_PRIVATE}"""

RECENT_AND_SHARED_GAMES = f"""
SELECT response_id, key AS list_name, pos, endpoint, user_id, (e->>'appid')::BIGINT AS appid, e->>'name' AS name,
       (e->>'playtime_2weeks')::BIGINT AS playtime_2weeks, (e->>'playtime_forever')::BIGINT AS playtime_forever
FROM {elements(members(successful_responses("platform_responses"), "doc->'response'"), "$", "member")}
WHERE endpoint = 'shared_games' OR (endpoint = 'recent_games' AND key = 'games')"""

PLAYER_BANS = f"""
SELECT response_id, user_id, e->>'SteamId' AS listed_id, (e->>'CommunityBanned')::BOOLEAN AS community_banned,
       (e->>'VACBanned')::BOOLEAN AS vac_banned, (e->>'NumberOfVACBans')::BIGINT AS vac_bans,
       (e->>'DaysSinceLastBan')::BIGINT AS days_since_last_ban, e->>'EconomyBan' AS economy_ban
FROM {elements(_endpoint_responses("bans"), "$.players")} WHERE pos = 0"""

USER_STATS_FIELDS = f"""
WITH RECURSIVE nodes AS (
    SELECT response_id, app_id, '$' AS path, doc AS node FROM {_endpoint_responses("user_stats")} WHERE app_id IS NOT NULL
    UNION ALL
    SELECT response_id, app_id, nodes.path || CASE json_type(node) WHEN 'ARRAY' THEN '[]' ELSE '.' || child.key END,
           child.value
    FROM nodes, json_each(node) AS child WHERE json_type(node) IN ('ARRAY', 'OBJECT')),
leaves AS (
    SELECT *, CASE coalesce(json_type(node), 'NULL') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                   WHEN 'NULL' THEN 'null' ELSE 'number' END AS value_type,
           CASE WHEN value_type = 'number' THEN node::DOUBLE END AS amount
    FROM nodes WHERE coalesce(json_type(node), 'NULL') NOT IN ('ARRAY', 'OBJECT'))
SELECT app_id, path, value_type, count(*) AS occurrences, count(DISTINCT response_id) AS responses,
       min(amount) AS min_number, max(amount) AS max_number
FROM leaves GROUP BY ALL"""

RAREST_PLAYER_UNLOCKS = f"""
WITH users AS {latest_responses(_endpoint_responses("achievements"), "user_id, app_id", is_json_array("$.playerstats.achievements"))},
games AS {latest_responses(_endpoint_responses("global_achievements"), "app_id", is_json_array("$.achievementpercentages.achievements"))},
unlocks AS (
    SELECT DISTINCT user_id, app_id, e->>'apiname' AS apiname FROM {elements("users", "$.playerstats.achievements")}
    WHERE (e->>'achieved') = '1' AND user_id IS NOT NULL),
rarity AS (
    SELECT app_id, achievement AS apiname, min(percent) AS percent FROM ({GLOBAL_ACHIEVEMENTS})
    WHERE response_id IN (SELECT response_id FROM games) GROUP BY ALL)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY percent, app_id, apiname))::INT AS place,
       app_id, apiname, percent
FROM unlocks JOIN rarity USING (app_id, apiname) QUALIFY place <= 3"""

PLATFORM_EXTRACT = f"""
WITH usable AS (
    SELECT response_id, len(CASE endpoint
        WHEN 'news' THEN doc->'$.appnews.newsitems[*]'
        WHEN 'global_achievements' THEN doc->'$.achievementpercentages.achievements[*]'
        WHEN 'global_stats' THEN doc->'$.response.globalstats.*'
        WHEN 'game_schema' THEN doc->'$.game.availableGameStats.*[*]'
        WHEN 'summaries' THEN doc->'$.response.players[*]'
        WHEN 'friends' THEN doc->'$.friendslist.friends[*]'
        WHEN 'achievements' THEN doc->'$.playerstats.achievements[*]'
        WHEN 'user_stats' THEN doc->'$.playerstats.stats[*]'
        WHEN 'recent_games' THEN doc->'$.response.games[*]'
        WHEN 'shared_games' THEN doc->'$.response.*[*]'
        WHEN 'bans' THEN (doc->'$.players[*]')[1:1] END) AS records
    FROM {successful_responses("platform_responses")} WHERE NOT {_IS_PRIVATE})
SELECT endpoint, count(*) AS responses, count(*) - count(usable.response_id) AS rejected,
       coalesce(sum(records), 0)::BIGINT AS records
FROM (SELECT DISTINCT endpoint, response_id FROM platform_responses) LEFT JOIN usable USING (response_id)
GROUP BY endpoint"""


def _latest_list(endpoint: str, path: str, keys: str = "user_id") -> str:
    latest_subquery = latest_responses(
        _endpoint_responses(endpoint), keys, is_json_array(path)
    )
    return f"(SELECT {keys}, user_id::VARCHAR AS own_id, json_extract(doc, '{path}[*]') AS listed FROM {latest_subquery})"


PLATFORM_PLAYER_OVERVIEW = f"""
WITH names AS (
    SELECT user_id, [e->>'personaname' FOR e IN listed IF (e->>'steamid') = own_id][1] AS persona_name
    FROM {_latest_list("summaries", "$.response.players")}
), bans AS (
    SELECT user_id, CASE WHEN (listed[1]->>'SteamId') = own_id THEN (listed[1]->>'VACBanned')::BOOLEAN END AS vac_banned
    FROM {_latest_list("bans", "$.players")}
), circles AS (
    SELECT user_id, list_distinct([e->>'steamid' FOR e IN listed]) AS ids
    FROM {_latest_list("friends", "$.friendslist.friends")}
), friendships AS (
    SELECT user_id, len(ids) AS friends,
           (SELECT count(*) FROM bans WHERE vac_banned AND list_contains(ids, bans.user_id::VARCHAR)) AS banned_friends
    FROM circles
), games AS (
    SELECT user_id, len(listed) AS recent_games,
           coalesce(list_sum([(e->>'playtime_2weeks')::BIGINT FOR e IN listed]), 0)::BIGINT AS recent_playtime
    FROM {_latest_list("recent_games", "$.response.games")}
), unlocks AS (
    SELECT user_id, sum(list_unique([e->>'apiname' FOR e IN listed IF (e->>'achieved') = '1']))::BIGINT AS unlocked
    FROM {_latest_list("achievements", "$.playerstats.achievements", "user_id, app_id")}
    WHERE app_id IS NOT NULL GROUP BY user_id
)
SELECT * FROM (SELECT DISTINCT user_id FROM platform_responses WHERE user_id IS NOT NULL)
LEFT JOIN names USING (user_id) LEFT JOIN bans USING (user_id) LEFT JOIN friendships USING (user_id)
LEFT JOIN games USING (user_id) LEFT JOIN unlocks USING (user_id)"""
