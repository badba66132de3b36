"""DuckDB reference SQL for the profiling queries."""

from questframe.plans.shared_sql import MEASURE_VALUES
from questframe.sources.accounts import MEASURES

_IS_MISSING = "COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan')"


def _bin_bounds(column: str, window: str) -> str:
    margin = f"CASE WHEN min({column}) OVER {window} = max({column}) OVER {window} THEN 0.5 ELSE 0 END"
    return f"min({column}) OVER {window} - {margin} AS {column}_lo, max({column}) OVER {window} + {margin} AS {column}_hi"


def _bin_index(column: str) -> str:
    return f"least(floor(10 * ({column} - {column}_lo) / ({column}_hi - {column}_lo)), 9)::INT"


DUPLICATE_REPORT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
               (SELECT count(*)::INT FROM (DESCRIBE {table})) AS column_count,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows FROM {table}"""
    for table in (
        "leaderboard",
        "profile_responses",
        "player_activity",
        "price_quotes",
        "login_points",
    )
)

MISSING_REPORT = " UNION ALL ".join(
    f"""(WITH flags AS (SELECT row_number() OVER () AS line, ({_IS_MISSING}) AS "\\0" FROM {table}),
         cells AS MATERIALIZED (UNPIVOT flags ON COLUMNS(* EXCLUDE (line)) INTO NAME column_name VALUE missing)
         SELECT '{table}' AS table_name, column_name, count(*) FILTER (missing) AS missing_count, count(*) AS row_count,
                (SELECT count(DISTINCT line) FROM cells WHERE missing) AS rows_with_missing
         FROM cells GROUP BY column_name)"""
    for table in ("leaderboard", "player_activity", "price_quotes")
)

MISSING_ROWS = f"""
WITH flags AS (SELECT account_id AS id, ({_IS_MISSING}) AS "\\0" FROM player_activity),
places AS (SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE player_activity)),
gaps AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY id) <= 5 AS is_example
    FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (id)) INTO NAME column_name VALUE missing) JOIN places USING (column_name)
    WHERE missing)
SELECT id AS account_id, list(column_name ORDER BY place) AS missing_columns,
       coalesce(list(column_name ORDER BY place) FILTER (is_example), []) AS example_for
FROM gaps GROUP BY id"""

DESCRIBE_COLUMNS = f"""
SELECT feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max_value,
       CASE WHEN n < 3 THEN NULL WHEN min_value = max_value THEN 0 ELSE skewness(value) END AS skewness
FROM {MEASURE_VALUES} GROUP BY feature"""

COLUMN_HISTOGRAMS = f"""
WITH spanned AS (SELECT feature, value, {_bin_bounds("value", "(PARTITION BY feature)")} FROM {MEASURE_VALUES}
                 WHERE value IS NOT NULL)
SELECT feature, bin::INT AS bin, value_lo + bin * (value_hi - value_lo) / 10 AS bin_start,
       value_lo + (bin + 1) * (value_hi - value_lo) / 10 AS bin_end,
       count(*) FILTER ({_bin_index("value")} = bin) AS row_count
FROM (SELECT *, unnest(range(10)) AS bin FROM spanned) GROUP BY ALL"""

BAR_SUMMARY = f"""
SELECT char_level, feature, count(value) AS n, min(value) AS min_value, max(value) AS max_value
FROM {MEASURE_VALUES} WHERE char_level IS NOT NULL AND feature <> 'char_level' GROUP BY ALL"""

PAIR_DENSITY = f"""
WITH points AS (
    SELECT a.feature AS feature_x, b.feature AS feature_y, a.value AS x, b.value AS y
    FROM {MEASURE_VALUES} a JOIN {MEASURE_VALUES} b USING (account_id)
    WHERE list_position({list(MEASURES)}, a.feature) < list_position({list(MEASURES)}, b.feature)
      AND x + y IS NOT NULL),
fitted AS (
    SELECT *, {_bin_bounds("x", "pair")}, {_bin_bounds("y", "pair")},
           regr_slope(y, x) OVER pair AS slope, regr_intercept(y, x) OVER pair AS intercept
    FROM points WINDOW pair AS (PARTITION BY feature_x, feature_y))
SELECT feature_x, feature_y, {_bin_index("x")} AS bin_x, {_bin_index("y")} AS bin_y, count(*) AS row_count,
       max(slope) FILTER (isfinite(slope)) AS slope, max(intercept) FILTER (isfinite(intercept)) AS intercept
FROM fitted GROUP BY ALL"""
