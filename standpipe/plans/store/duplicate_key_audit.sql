SELECT country, indicator, status, scenario, sector, access_level, year, count(*) AS row_count,
       count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_values,
       min(value) AS min_value, max(value) AS max_value, min(fact_id) AS first_fact_id,
       first(value ORDER BY fact_id) AS first_fact_value,
       CASE WHEN count(DISTINCT value) > 1 THEN 'conflict' ELSE 'repeat' END AS kind
FROM forecast_facts
GROUP BY ALL
HAVING count(*) > 1
