SELECT country, indicator, scenario, sector, access_level, count(*)::INT AS years_known,
       min(year) FILTER (c.coverage > 99) AS first_year,
       arg_min(c.coverage, year) FILTER (c.coverage > 99) AS coverage
FROM ${coverage} c
GROUP BY ALL
