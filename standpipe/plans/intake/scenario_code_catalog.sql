WITH codes AS (
    SELECT scenario_code, replace(coalesce(l.label, scenario_code), ';', '') AS scenario, sector,
           CASE WHEN regexp_matches(scenario_code, 'ALB|BS') THEN 'ALB'
                WHEN contains(scenario_code, 'SM') THEN 'SM'
                WHEN contains(scenario_code, 'Base') THEN 'Base' ELSE 'Unknown' END AS access_level,
           count(*) AS cells, count(DISTINCT country) AS countries
    FROM ${distinct_cells} c
    LEFT JOIN ${labels_in_force} l
      ON l.kind = 'scenario' AND l.code = replace(c.scenario_code, ';', '')
    WHERE scenario_code IS NOT NULL
    GROUP BY ALL)
SELECT scenario_code, scenario, sector, access_level,
       CASE WHEN contains(scenario, '2050') THEN 2050
            WHEN contains(scenario, '2030') THEN 2030 END AS horizon,
       cells, countries,
       count(*) OVER (PARTITION BY scenario, sector, access_level) AS same_variant_codes
FROM codes
