"""DuckDB reference queries for the jobs in `weather`."""

from tallyloom.plans.common_sql import FAHRENHEIT_EXPR, READINGS_CTE

STATION_MONTHLY_CLIMATE = f"""
WITH {READINGS_CTE}
SELECT station_id, date_trunc('month', obs_date)::DATE AS month_start,
       min(f) FILTER (entry_type = 'TMIN') AS lowest_f,
       first(obs_date ORDER BY tenths, obs_date) FILTER (entry_type = 'TMIN') AS coldest_date,
       avg(f) FILTER (entry_type = 'TMIN') AS mean_low_f,
       max(f) FILTER (entry_type = 'TMAX') AS highest_f,
       avg(f) FILTER (entry_type = 'TMAX') AS mean_high_f,
       (count(*) FILTER (entry_type = 'TMIN' AND tenths < 0))::INT AS frost_days
FROM readings
WHERE entry_type IN ('TMIN', 'TMAX')
GROUP BY 1, 2
"""

COLDEST_STATIONS_BY_DAY = f"""
WITH {READINGS_CTE}
SELECT obs_date, station_id, f AS min_f, count(*) OVER (PARTITION BY obs_date) AS reporting
FROM readings
WHERE entry_type = 'TMIN'
QUALIFY tenths = min(tenths) OVER (PARTITION BY obs_date)
"""

FROST_SPELLS = f"""
WITH {READINGS_CTE},
frost AS (
    SELECT *, obs_date - row_number() OVER (PARTITION BY station_id ORDER BY obs_date)::INT AS run
    FROM readings WHERE entry_type = 'TMIN' AND tenths < 0
)
SELECT station_id, min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(*)::INT AS n_days, min(f) AS min_f
FROM frost
GROUP BY station_id, run
"""

WEATHER_DAILY_UPSERT = f"""
WITH marked AS (
    SELECT *, line_no = max(line_no) OVER (PARTITION BY station_id, obs_date, entry_type) AS stands
    FROM weather WHERE entry_type IN ('TMIN', 'TMAX', 'PRCP')
)
SELECT station_id, obs_date,
       max({FAHRENHEIT_EXPR}) FILTER (stands AND entry_type = 'TMIN') AS min_f,
       max({FAHRENHEIT_EXPR}) FILTER (stands AND entry_type = 'TMAX') AS max_f,
       max(tenths / 10) FILTER (stands AND entry_type = 'PRCP') AS rain_mm,
       count(*) FILTER (NOT stands) AS replaced
FROM marked
GROUP BY 1, 2
"""
