"""DuckDB reference SQL for the feature preparation queries."""

from questframe.plans.shared_sql import format_per_measure

_LOG_SCALE_TEMPLATE = (
    "round_even(ln(CASE WHEN {value} <= 0 THEN 1 ELSE {value} END), 3) AS {name}"
)
_STANDARD_SCALE_TEMPLATE = """CASE WHEN min({value}) OVER () = max({value}) OVER () THEN {value} * 0
    ELSE ({value} - avg({value}) OVER ()) / stddev_pop({value}) OVER () END AS {name}"""
_IMPUTE_MEDIAN_TEMPLATE = (
    "round_even(coalesce({value}, median({value}) OVER ()), 0) AS {name}"
)
_QUANTILE_EDGES_TEMPLATE = (
    "quantile_cont({value}, [0, 0.25, 0.5, 0.75, 1]) OVER () AS {name}_edges"
)
_QUANTILE_SCORE_TEMPLATE = """CASE WHEN list_unique({name}_edges) = 5 AND {value} IS NOT NULL
    THEN 1 + len(list_filter({name}_edges[2:4], lambda edge: edge < {name})) END::INT AS {name}"""

LOG_SCALE = f"""
SELECT account_id, days_idle, session_count, gold_spent, hours_last
FROM (SELECT account_id, {format_per_measure(_LOG_SCALE_TEMPLATE)} FROM player_activity)"""

STANDARD_SCALE = f"SELECT account_id, {format_per_measure(_STANDARD_SCALE_TEMPLATE)} FROM player_activity"

IMPUTE_MEDIAN = f"SELECT account_id, {format_per_measure(_IMPUTE_MEDIAN_TEMPLATE)} FROM player_activity"

FILL_CONSTANT = f"SELECT account_id, {format_per_measure('coalesce({value}, 0) AS {name}')} FROM player_activity"

QUANTILE_SCORES = f"""
SELECT account_id, {format_per_measure(_QUANTILE_SCORE_TEMPLATE)} FROM (SELECT *, {format_per_measure(_QUANTILE_EDGES_TEMPLATE)} FROM player_activity)"""

CLASS_WEIGHTS = """
SELECT *, row_count / sum(row_count) OVER () AS share, sum(row_count) OVER () / (count(*) OVER () * row_count) AS weight
FROM (SELECT engagement, count(*) AS row_count FROM player_activity WHERE engagement IS NOT NULL GROUP BY engagement)"""
