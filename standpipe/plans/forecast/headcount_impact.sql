SELECT indicator, scenario, sector, access_level, year, count(*) AS countries,
       count(population) AS countries_weighted,
       count(*) FILTER (value < baseline_value) AS countries_improved,
       sum(absolute_change / 100 * population) AS change_millions
FROM ${yearly_scenario_differences}
LEFT JOIN ${population} USING (country, scenario, sector, access_level, year)
WHERE indicator IN ${rate_indicators} AND status IS NULL AND baseline_value IS NOT NULL
GROUP BY ALL
