WITH dated AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(loaded_at)))::DATE AS load_month
    FROM forecast_facts),
known AS (
    SELECT *
    FROM dated
    JOIN (SELECT DISTINCT load_month AS as_of_month FROM dated) ON load_month <= as_of_month
    WHERE scenario = 'Base' AND sector = 'Base' AND access_level = 'Base' AND value IS NOT NULL
      AND indicator IN ${access_indicators} AND status IN ('Basic', 'SafelyManaged')
    QUALIFY row_number() OVER (PARTITION BY as_of_month, country, indicator, status, year
                               ORDER BY exported_at DESC, fact_id DESC) = 1),
monthly AS (
    SELECT as_of_month, country, indicator, count(*)::INT AS years_known,
           min(year) FILTER (coverage > 99) AS first_year
    FROM (SELECT as_of_month, country, indicator, year, sum(value) AS coverage
          FROM known GROUP BY ALL)
    GROUP BY ALL)
SELECT *, lag(as_of_month) OVER months IS NOT NULL
          AND first_year IS DISTINCT FROM lag(first_year) OVER months AS changed
FROM monthly
WINDOW months AS (PARTITION BY country, indicator ORDER BY as_of_month)
