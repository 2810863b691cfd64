WITH covered AS ${coverage},
spread AS (
    SELECT country, indicator, year, count(*) AS variants, min(coverage) AS low,
           quantile_cont(coverage, 0.25) AS p25, quantile_cont(coverage, 0.5) AS p50,
           quantile_cont(coverage, 0.75) AS p75, max(coverage) AS high,
           first(scenario ORDER BY coverage DESC, scenario) AS best_scenario
    FROM covered
    WHERE NOT is_baseline
    GROUP BY ALL)
SELECT spread.*, b.coverage AS baseline_coverage
FROM spread LEFT JOIN (SELECT * FROM covered WHERE is_baseline) b USING (country, indicator, year)
