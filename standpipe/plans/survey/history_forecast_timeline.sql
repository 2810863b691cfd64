WITH observed AS (
    SELECT country, sheet, year, total_basic FROM ${current_readings}
    WHERE total_basic IS NOT NULL AND sheet IN ('Water', 'Sanitation')),
offsets AS (
    SELECT country, sheet, -arg_max(miss, year) AS shift FROM ${forecast_errors} GROUP BY ALL)
SELECT country, sheet AS sector, year, 'observed' AS source, total_basic AS value,
       total_basic AS aligned_value
FROM observed
UNION ALL
SELECT c.country, c.service, c.year, 'forecast', c.coverage,
       least(greatest(c.coverage + coalesce(f.shift, 0), 0), 100)
FROM ${coverage} c
LEFT JOIN offsets f ON f.country = c.country AND f.sheet = c.service
WHERE c.is_baseline AND NOT EXISTS (
    SELECT 1 FROM observed o
    WHERE o.country = c.country AND o.sheet = c.service AND o.year >= c.year)
