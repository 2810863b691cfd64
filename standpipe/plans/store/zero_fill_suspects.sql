WITH neighboured AS (
    SELECT *, lag(year) OVER series AS previous_year, lead(year) OVER series AS next_year,
           lag(value) OVER series AS earlier, lead(value) OVER series AS later
    FROM ${current_facts}
    WINDOW series AS (
        PARTITION BY country, indicator, status, scenario, sector, access_level ORDER BY year))
SELECT fact_id, country, indicator, status, scenario, sector, access_level, year, previous_year,
       next_year,
       earlier + (later - earlier) * ((year - previous_year) / (next_year - previous_year))
           AS repaired_value
FROM neighboured
WHERE value = 0 AND (earlier > 0 AND later > 0 OR earlier < 0 AND later < 0)
