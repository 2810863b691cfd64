WITH paired AS (
    SELECT country, indicator, status, scenario, sector, access_level, year, value,
           max(value) FILTER (is_baseline) OVER (PARTITION BY country, indicator, status, year)
               AS baseline_value,
           value - baseline_value AS absolute_change,
           absolute_change / nullif(baseline_value, 0) * 100 AS percent_change
    FROM ${current_facts}
    QUALIFY NOT is_baseline)
SELECT *, min(year) FILTER (abs(percent_change) > 1) OVER (
           PARTITION BY country, indicator, status, scenario, sector, access_level) AS diverges_in
FROM paired
