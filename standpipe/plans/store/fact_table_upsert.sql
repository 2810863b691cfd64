SELECT country, indicator, status, scenario, sector, access_level, year, fact_id, unit, value,
       exported_at, min(loaded_at) OVER same_key AS first_loaded_at
FROM forecast_facts
WHERE value IS NOT NULL
WINDOW same_key AS (PARTITION BY country, indicator, status, scenario, sector, access_level, year)
QUALIFY row_number() OVER (same_key ORDER BY exported_at DESC, fact_id DESC) = 1
