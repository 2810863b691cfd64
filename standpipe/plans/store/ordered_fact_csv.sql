SELECT fact_id,
       row_number() OVER (ORDER BY f.country, f.indicator, f.scenario, f.sector, f.access_level,
                                   f.status NULLS FIRST, year, fact_id) AS position,
       nullif(country, '') AS country, nullif(indicator, '') AS indicator,
       nullif(status, '') AS status, nullif(scenario, '') AS scenario, nullif(sector, '') AS sector,
       nullif(access_level, '') AS access_level, nullif(unit, '') AS unit, year, value
FROM forecast_facts f
