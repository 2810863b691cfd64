SELECT indicator, scenario, sector, access_level, year, count(*) AS countries,
       count(*) FILTER (coverage > 99) AS countries_above_99, avg(coverage) AS mean_coverage,
       sum(population) AS population_millions,
       sum(population * coverage) / sum(population) AS weighted_coverage,
       sum(population * greatest(100 - coverage, 0) / 100) AS unserved_millions
FROM ${coverage}
LEFT JOIN (SELECT * FROM ${population} WHERE population > 0)
    USING (country, scenario, sector, access_level, year)
GROUP BY ALL
