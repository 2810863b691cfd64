SELECT country, indicator, status, scenario, sector, access_level, year, value,
       lag(year) OVER series AS previous_year, value - lag(value) OVER series AS step,
       step / (year - previous_year) AS step_per_year,
       step / nullif(lag(value) OVER series, 0) * 100 AS percent_step
FROM ${current_facts}
WINDOW series AS (
    PARTITION BY country, indicator, status, scenario, sector, access_level ORDER BY year)
QUALIFY previous_year IS NOT NULL
