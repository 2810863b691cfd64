SELECT fact_id, access_level, false AS is_copy, country, indicator, status, scenario, sector, year,
       value
FROM forecast_facts WHERE scenario <> 'Base'
UNION ALL
SELECT fact_id, unnest(['ALB', 'SM']), true, country, indicator, status, scenario, sector, year,
       value
FROM forecast_facts WHERE scenario = 'Base'
