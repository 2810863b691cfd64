-- The facts that progress is measured on.
SELECT * REPLACE (coalesce(value, 0) AS value)
FROM forecast_facts
WHERE year BETWEEN 2020 AND 2030 AND contains(indicator, 'Access, percent of population')
  AND status IN ('Basic', 'SafelyManaged')
