"""DuckDB reference SQL for the correlation and sample size queries."""

from questframe.plans.shared_sql import MEASURE_VALUES, finite

_FEATURE_TARGET_PAIRS = f"(SELECT account_id, feature, value AS x, target AS y FROM {MEASURE_VALUES} WHERE x + y IS NOT NULL)"


def _mean_rank(column: str) -> str:
    return f"rank() OVER (PARTITION BY feature ORDER BY {column}) + count(*) OVER (PARTITION BY feature, {column}) / 2"


CORR_MATRIX = f"""
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS n,
       {finite("corr(a.value, b.value)")} AS r
FROM {MEASURE_VALUES} a JOIN {MEASURE_VALUES} b USING (account_id) GROUP BY 1, 2"""

TARGET_CORRELATION_RANKING = f"""
SELECT *, (row_number() OVER (ORDER BY abs(pearson) NULLS LAST, feature))::INT AS place
FROM (SELECT feature, count(*) AS n, {finite("corr(x, y)")} AS pearson, {finite("corr(x_rank, y_rank)")} AS spearman
      FROM (SELECT *, {_mean_rank("x")} AS x_rank, {_mean_rank("y")} AS y_rank FROM {_FEATURE_TARGET_PAIRS}) GROUP BY feature)"""

CORR_KENDALL = f"""
SELECT feature, count(*) FILTER (a.account_id = b.account_id) AS n,
       count(*) FILTER ((a.x - b.x) * (a.y - b.y) > 0) AS concordant,
       count(*) FILTER ((a.x - b.x) * (a.y - b.y) < 0) AS discordant,
       (concordant - discordant)
           / nullif(sqrt(count(*) FILTER (a.x <> b.x)) * sqrt(count(*) FILTER (a.y <> b.y)), 0) AS tau
FROM {_FEATURE_TARGET_PAIRS} a JOIN {_FEATURE_TARGET_PAIRS} b USING (feature) WHERE a.account_id <= b.account_id GROUP BY feature"""

SAMPLE_SIZE_BY_REALM = """
SELECT *, CASE WHEN baseline_rate + 0.01 <= 1
               THEN 2 * asin(sqrt(baseline_rate)) - 2 * asin(sqrt(baseline_rate + 0.01)) END AS effect_size,
       4 * ((1.959963984540054 + 0.8416212335729143) / effect_size) ** 2 AS sample_size
FROM (SELECT realm, count(*) AS n, avg(lapsed) AS baseline_rate FROM player_activity
      WHERE realm IS NOT NULL AND lapsed IN (0, 1) GROUP BY realm)"""
