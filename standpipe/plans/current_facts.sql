-- The last exported non-null value of each series and year.
SELECT *, scenario = 'Base' AND sector = 'Base' AND access_level = 'Base' AS is_baseline
FROM forecast_facts
WHERE value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY country, indicator, status, scenario, sector, access_level, year
    ORDER BY exported_at DESC, fact_id DESC) = 1
