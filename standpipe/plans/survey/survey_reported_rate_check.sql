WITH measured AS (
    SELECT workbook_id, sheet, country, year, unnest(['basic', 'safe']) AS measure,
           unnest([total_basic, total_safe]) AS total, unnest([rate_basic, rate_safe]) AS rate
    FROM ${release_readings}),
computed AS (
    SELECT workbook_id, sheet, country, measure,
           (arg_max(total, year) - arg_min(total, year)) / (max(year) - min(year)) AS computed_rate
    FROM measured WHERE total IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
reported AS (
    SELECT workbook_id, sheet, country, measure, arg_max(rate, year) AS reported_rate
    FROM measured WHERE rate IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN reported_rate IS NULL THEN 'unreported'
               WHEN abs(computed_rate - reported_rate) > 0.1 THEN 'differs' ELSE 'agrees'
          END AS verdict
FROM computed LEFT JOIN reported USING (workbook_id, sheet, country, measure)
