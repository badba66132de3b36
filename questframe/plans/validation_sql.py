"""DuckDB reference SQL for the validation query."""

from questframe.plans.characters_sql import COMPLETE_ACHIEVEMENTS, FETCHED_PROFILES
from questframe.plans.shared_sql import successful_responses, is_json_array

_COMPLETENESS_CONDITIONS = {
    "profile_responses": f"response_id IN (SELECT response_id FROM {FETCHED_PROFILES})",
    "achievement_responses": f"response_id IN (SELECT response_id FROM {COMPLETE_ACHIEVEMENTS})",
    "raid_responses": f"""CASE endpoint WHEN 'reports' THEN {is_json_array("$")} WHEN 'events' THEN {is_json_array("$.events")}
        WHEN 'fights' THEN {is_json_array("$.fights")} AND {is_json_array("$.friendlies")} AND {is_json_array("$.enemies")}
        ELSE true END""",
    "platform_responses": "len(json_keys(doc)) > 0",
}

RESPONSE_QUARANTINE = " UNION ALL ".join(
    f"""SELECT '{table}' AS source, response_id,
               CASE WHEN code IS NULL THEN 'no_response' WHEN code <> 200 THEN 'http_error'
                    WHEN doc IS NULL THEN 'malformed'
                    WHEN '{table}' = 'platform_responses' AND (doc->>'$.playerstats.error') IS NOT NULL THEN 'private'
                    WHEN {is_complete} THEN 'ok' ELSE 'incomplete' END AS status
        FROM (SELECT DISTINCT response_id, status_code AS code FROM {table})
        LEFT JOIN {successful_responses(table)} USING (response_id)"""
    for table, is_complete in _COMPLETENESS_CONDITIONS.items()
)
