WITH marked AS (
    SELECT *, epoch_us(exported_at) - lag(epoch_us(exported_at)) OVER (
               PARTITION BY country ORDER BY exported_at) > 30 * 60 * 1000000 AS starts
    FROM forecast_facts),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY country ORDER BY exported_at)
               AS session_no
    FROM marked)
SELECT country, min(exported_at) AS first_export, max(exported_at) AS last_export,
       count(*) AS facts,
       count(*) FILTER (scenario = 'Base' AND sector = 'Base' AND access_level = 'Base')
           AS baseline_facts
FROM numbered
GROUP BY country, session_no
