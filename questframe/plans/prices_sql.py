"""DuckDB reference SQL for the price queries."""

from questframe.plans.shared_sql import finite

QUOTES = f"(SELECT DISTINCT quote_id, item_id, quoted_at, {finite('price')} AS price FROM price_quotes)"

FIRST_DIFFERENCE = f"""
SELECT *, price - lag(price) OVER (PARTITION BY item_id ORDER BY quoted_at, quote_id) AS subtracted FROM {QUOTES}"""

CHRONOLOGICAL_SPLIT = f"""
SELECT quote_id, item_id, row_number() OVER (PARTITION BY item_id ORDER BY quoted_at, quote_id) AS seq,
       CASE WHEN seq <= 9 * count(*) OVER (PARTITION BY item_id) // 10 THEN 'train' ELSE 'test' END AS split
FROM {QUOTES} WHERE price IS NOT NULL"""

MONTHLY_PRICE_SERIES = f"""
WITH means AS (SELECT item_id, last_day(quoted_at::DATE) AS month_end, avg(price) AS downsampled
               FROM {QUOTES} GROUP BY ALL),
spans AS (SELECT item_id, min(month_end) FILTER (downsampled IS NOT NULL) AS opening, max(month_end) AS closing
          FROM means GROUP BY item_id),
months AS (SELECT item_id, last_day(unnest(generate_series(date_trunc('month', opening), closing, INTERVAL 1 MONTH)))
                      AS month_end FROM spans),
flanked AS (
    SELECT *, max(known) OVER (PARTITION BY item_id ORDER BY month_end) AS a,
           min(known) OVER (PARTITION BY item_id ORDER BY month_end DESC) AS b
    FROM (SELECT *, CASE WHEN downsampled IS NOT NULL THEN {{'day': month_end, 'price': downsampled}} END AS known
          FROM months LEFT JOIN means USING (item_id, month_end)))
SELECT item_id, month_end, downsampled,
       coalesce(downsampled, a.price + (b.price - a.price) * (month_end - a.day) / (b.day - a.day), a.price)
           AS interpolated
FROM flanked"""

MONTHLY_SERIES = f"""
SELECT item_id, month_end, interpolated AS value FROM ({MONTHLY_PRICE_SERIES})
QUALIFY month_end <= max(month_end) FILTER (downsampled IS NOT NULL) OVER (PARTITION BY item_id)"""

AUTOCORRELATION = f"""
WITH centred AS (
    SELECT item_id, month_end, value - avg(value) OVER item AS d, (count(*) OVER item)::INT AS n,
           n * var_pop(value) OVER item AS squares
    FROM ({MONTHLY_SERIES}) WINDOW item AS (PARTITION BY item_id)
    QUALIFY max(value) OVER item - min(value) OVER item >= 1e-9)
SELECT item_id, datediff('month', b.month_end, a.month_end)::INT AS lag, a.n, sum(a.d * b.d / a.squares) AS acf
FROM centred a JOIN centred b USING (item_id) WHERE lag BETWEEN 0 AND 100 GROUP BY ALL"""

SEASONAL_DECOMPOSE = f"""
WITH usable AS (
    SELECT * FROM ({MONTHLY_SERIES}) WINDOW item AS (PARTITION BY item_id)
    QUALIFY count(*) OVER item >= 24 AND min(value) OVER item > 0),
trended AS (
    SELECT item_id, month_end, month(month_end) AS season, value AS observed,
           CASE WHEN count(*) OVER early + count(*) OVER late = 24
                THEN (avg(value) OVER early + avg(value) OVER late) / 2 END AS trend
    FROM usable
    WINDOW early AS (PARTITION BY item_id ORDER BY month_end ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING),
           late AS (PARTITION BY item_id ORDER BY month_end ROWS BETWEEN 5 PRECEDING AND 6 FOLLOWING)),
seasons AS (
    SELECT item_id, season, avg(observed / trend) / avg(avg(observed / trend)) OVER (PARTITION BY item_id) AS seasonal
    FROM trended GROUP BY item_id, season)
SELECT item_id, month_end, observed, trend, seasonal, observed / (trend * seasonal) AS residual
FROM trended JOIN seasons USING (item_id, season)"""
