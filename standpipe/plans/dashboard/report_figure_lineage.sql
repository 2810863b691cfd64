WITH facts AS (SELECT *, (file_name, row_no, col_no) AS place FROM ${exported_facts}),
covered AS (SELECT * FROM facts WHERE status IN ('Basic', 'SafelyManaged')),
searched AS (
    SELECT * FROM covered
    WHERE scenario = 'Base' AND indicator IN (SELECT indicator FROM ${access_indicators})
      AND country IN (SELECT old_name FROM country_lookup WHERE old_name <> '')),
full_years AS (
    SELECT country, indicator, year FROM searched GROUP BY ALL
    HAVING coalesce(sum(cell_value) FILTER (status = 'Basic'), 0)
           + coalesce(sum(cell_value) FILTER (status = 'SafelyManaged'), 0) > 99),
progress AS (
    SELECT * FROM covered
    WHERE contains(indicator, 'Access, percent of population') AND year BETWEEN 2020 AND 2030),
divisors AS (
    SELECT * FROM progress
    WHERE scenario = 'Base'
    QUALIFY rank() OVER (PARTITION BY country, indicator ORDER BY sector, access_level) = 1),
factors AS (
    SELECT p.place AS own, d.place AS base
    FROM progress p JOIN divisors d USING (country, indicator)
    WHERE p.scenario <> 'Base'),
pairs AS (
    SELECT f.*, b.place AS base
    FROM facts f
    JOIN facts b ON b.scenario = 'Base' AND b.country = f.country AND b.indicator = f.indicator
                AND b.year = f.year AND b.status IS NOT DISTINCT FROM f.status
    WHERE f.scenario <> 'Base' AND f.access_level IN ('ALB', 'SM') AND f.year IN (2030, 2050)),
uses (report, own, role, used) AS (
    SELECT 'full_access_year_report', place, 'own', place
    FROM searched s
    WHERE NOT EXISTS (SELECT 1 FROM full_years y
                      WHERE y.country = s.country AND y.indicator = s.indicator AND y.year < s.year)
    UNION ALL SELECT 'progress_rate_report', place, 'own', place FROM progress
    UNION ALL SELECT 'progress_factor_report', own, 'own', own FROM factors
    UNION ALL SELECT 'progress_factor_report', own, 'baseline', base FROM factors
    UNION ALL SELECT 'scenario_difference_report', place, 'own', place FROM pairs
    UNION ALL SELECT 'scenario_difference_report', place, 'baseline', base FROM pairs
    UNION ALL
    SELECT 'scenario_difference_report', p.place, 'weight', w.place
    FROM pairs p JOIN facts w USING (country, year, scenario, sector, access_level)
    WHERE w.indicator = 'Population - Millions' AND p.indicator IN ${rate_indicators}),
included AS (
    SELECT place AS used, place FROM facts
    UNION ALL
    SELECT f.place, earlier.place
    FROM facts f JOIN facts earlier USING (country, indicator, scenario)
    WHERE f.accumulated AND f.year IN (2030, 2050) AND earlier.place < f.place)
SELECT DISTINCT report, o.country, o.indicator, o.scenario, o.sector, o.access_level,
       CASE WHEN report = 'scenario_difference_report' THEN o.status END AS status,
       CASE WHEN report = 'scenario_difference_report' THEN o.year END AS year,
       role, c.file_name, c.row_no, c.col_no, c.cell_value
FROM uses
JOIN included USING (used)
JOIN facts o ON o.place = own
JOIN facts c ON c.place = included.place
