SELECT country, scenario, sector, access_level, year, value AS population
FROM ${current_facts}
WHERE indicator = 'Population - Millions' AND status IS NULL
