SELECT *, lag(year) OVER series AS previous_year,
       (value - lag(value) OVER series) / (year - previous_year) AS change_per_year,
       avg(value) OVER (series RANGE 4 PRECEDING) AS mean_5y
FROM ${total_readings}
WINDOW series AS (PARTITION BY country, sheet, measure ORDER BY year)
