WITH pairs AS (
    SELECT m.*, p.value AS population
    FROM ${milestone_pairs} m
    LEFT JOIN forecast_facts p
      ON p.indicator = 'Population - Millions' AND p.country = m.country AND p.year = m.year
     AND p.scenario = m.scenario AND p.sector = m.sector AND p.access_level = m.access_level),
changes AS (
    SELECT *, 'percentual' AS change_kind,
           printf('%.1f', CASE WHEN base <> 0 THEN (value - base) / base * 100
                               WHEN base = 0 AND value > 0 THEN 'inf'::DOUBLE
                               WHEN base = 0 AND value < 0 THEN '-inf'::DOUBLE END) AS change
    FROM pairs
    UNION ALL
    SELECT *, 'absolute',
           printf('%.2f', CASE WHEN indicator IN ${rate_indicators} THEN (value - base) * population
                               ELSE value - base END)
    FROM pairs)
SELECT change::DOUBLE + 0.0 AS value, year, indicator, unit, status, country, scenario, sector,
       access_level,
       CASE WHEN contains(scenario, '2050') THEN 2050
            WHEN contains(scenario, '2030') THEN 2030 END AS horizon,
       change_kind
FROM changes
