SELECT sheet, year, CASE grouping(world_region) WHEN 1 THEN 'world' ELSE 'region' END AS level,
       world_region, count(*) AS countries, sum(r.population_k) AS population_k,
       sum(r.population_k * total_basic) / sum(r.population_k) AS basic_coverage,
       sum(r.population_k * total_safe) / sum(r.population_k) FILTER (total_safe IS NOT NULL)
           AS safe_coverage,
       sum(CASE WHEN total_safe IS NULL THEN 0 ELSE r.population_k END) / sum(r.population_k)
           AS safe_population_share
FROM ${current_readings} r
WHERE total_basic IS NOT NULL AND r.population_k > 0
GROUP BY sheet, year, ROLLUP (world_region)
