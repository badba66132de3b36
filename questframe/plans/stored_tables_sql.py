"""DuckDB reference SQL for the catalog table queries."""

TABLE_PUBLISH_RANGE_READ = """
SELECT player, realm, achievement_points, hours_played FROM leaderboard
WHERE achievement_points BETWEEN 10000 AND 20000"""

TABLE_APPEND = """
SELECT batch, count(quote_id) AS rows_appended, 4 * count(quote_id) + count(price) AS cells_appended,
       (sum(count(quote_id)) OVER (ORDER BY batch))::BIGINT AS table_rows
FROM (VALUES (1, 0, 2019), (2, 2020, 2022), (3, 2023, 9999)) AS batches(batch, first_year, last_year)
LEFT JOIN price_quotes ON year(received_at) BETWEEN first_year AND last_year
GROUP BY batch"""

TABLE_CLEAR = """
SELECT year(quoted_at)::INT AS quote_year, count(*) AS rows_before,
       count(*) FILTER (year(quoted_at) <> 2020) AS rows_after_range, 0::BIGINT AS rows_after_all
FROM price_quotes GROUP BY 1"""

TABLE_RANGE_WRITE = """
SELECT quote_year, count(*) AS rows_before,
       CASE WHEN quote_year BETWEEN 2021 AND 2022 THEN count(DISTINCT quote_id) ELSE count(*) END AS rows_after
FROM (SELECT quote_id, year(quoted_at)::INT AS quote_year FROM price_quotes) GROUP BY 1"""

TABLE_VERSION_HISTORY = """
WITH quotes AS (
    SELECT year(quoted_at)::INT AS quote_year,
        1 + (year(received_at) >= 2020)::INT + (year(received_at) > 2022)::INT AS batch
    FROM price_quotes),
cleared AS (SELECT count(DISTINCT batch) AS folders FROM quotes WHERE quote_year = 2020),
steps(place, step, last_batch, has_2020) AS (VALUES
    (1, 'append 1', 1, true), (2, 'append 2', 2, true), (3, 'append 3', 3, true), (4, 'clear range', 3, false),
    (5, 'compact', 3, false), (6, 'clear', 0, false), (7, 'restore', 3, true)),
versions AS (
    SELECT steps.*, sum(CASE step WHEN 'clear range' THEN folders > 0 WHEN 'compact' THEN folders < 3 ELSE true
        END::INT) OVER (ORDER BY place)::INT AS version
    FROM steps, cleared)
SELECT step, version, quote_year, count(batch) AS quotes
FROM versions LEFT JOIN quotes ON batch <= last_batch AND (has_2020 OR quote_year <> 2020) GROUP BY ALL"""
