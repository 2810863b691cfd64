WITH milestones AS (SELECT * FROM ${current_facts} WHERE year IN (2030, 2050)),
pairs AS (
    SELECT s.*, b.value AS base, p.value AS population
    FROM milestones s
    JOIN milestones b
      ON b.scenario = 'Base' AND b.country = s.country AND b.indicator = s.indicator
     AND b.year = s.year AND b.status IS NOT DISTINCT FROM s.status
    LEFT JOIN milestones p
      ON p.indicator = 'Population - Millions' AND p.country = s.country AND p.year = s.year
     AND p.scenario = s.scenario AND p.sector = s.sector AND p.access_level = s.access_level
    WHERE s.scenario <> 'Base' AND s.access_level IN ('ALB', 'SM')),
changes AS (
    SELECT *, 'percentual' AS change_kind,
           printf('%.1f', (value - base) / nullif(base, 0) * 100) AS change
    FROM pairs
    UNION ALL
    SELECT *, 'absolute',
           printf('%.2f', CASE WHEN indicator IN ${rate_indicators}
                               THEN (value - base) * population / 100 ELSE value - base END)
    FROM pairs)
SELECT change::DOUBLE + 0.0 AS value, year, indicator, unit, status, country, scenario, sector,
       access_level,
       CASE WHEN contains(scenario, '2050') THEN 2050
            WHEN contains(scenario, '2030') THEN 2030 END AS horizon,
       change_kind
FROM changes
