-- Each scenario fact of 2030 or 2050 with every baseline fact that it is compared with.
SELECT s.*, b.fact_id AS base_fact_id, b.value AS base
FROM forecast_facts s
JOIN forecast_facts b
  ON b.scenario = 'Base' AND b.country = s.country AND b.indicator = s.indicator
 AND b.year = s.year AND b.status IS NOT DISTINCT FROM s.status
WHERE s.year IN (2030, 2050) AND s.scenario <> 'Base' AND s.access_level IN ('ALB', 'SM')
