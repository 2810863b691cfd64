WITH reached AS (
    SELECT country, indicator, scenario, sector, access_level, is_baseline, max(year) AS last_year,
           min(year) FILTER (coverage > 99) AS first_year
    FROM ${coverage}
    GROUP BY ALL)
SELECT country, indicator, scenario, sector, access_level, last_year, first_year,
       max(first_year) FILTER (is_baseline) OVER (PARTITION BY country, indicator) AS baseline_year,
       baseline_year - first_year AS years_gained,
       CASE WHEN contains(scenario, '2050') THEN 2050
            WHEN contains(scenario, '2030') THEN 2030 END AS horizon,
       CASE WHEN horizon IS NOT NULL THEN coalesce(first_year <= horizon, false)
       END AS meets_horizon
FROM reached
