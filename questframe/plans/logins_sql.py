"""DuckDB reference SQL for the login queries."""

from questframe.plans.shared_sql import number

LOGIN_POSITIONS = f"""
SELECT * FROM (SELECT DISTINCT login_id, account_id, {number("lat")} AS lat, {number("lon")} AS lon FROM login_points)
WHERE abs(lat) <= 90 AND abs(lon) <= 180"""

LOGIN_MAP_DENSITY = f"""
SELECT floor(lat)::INT AS lat_cell, floor(lon)::INT AS lon_cell, count(*) AS logins,
       count(DISTINCT account_id) AS accounts
FROM ({LOGIN_POSITIONS}) WHERE lon < 0 GROUP BY ALL"""
