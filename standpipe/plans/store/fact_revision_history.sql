WITH exports AS (
    SELECT *, (country, indicator, status, scenario, sector, access_level, year) AS series_year
    FROM forecast_facts
    WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_year, exported_at ORDER BY fact_id DESC) = 1),
starts AS (
    SELECT * FROM exports
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY series_year ORDER BY exported_at))
SELECT country, indicator, status, scenario, sector, access_level, year,
       (row_number() OVER in_time)::INT AS version_no, value, exported_at AS valid_from,
       lead(exported_at) OVER in_time AS valid_to, value - lag(value) OVER in_time AS revision
FROM starts
WINDOW in_time AS (PARTITION BY series_year ORDER BY exported_at)
