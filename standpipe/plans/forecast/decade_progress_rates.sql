WITH rates AS (
    SELECT country, indicator, scenario, sector, access_level, period_start, is_baseline,
           count(*)::INT AS years_observed,
           (arg_max(coverage, year) - arg_min(coverage, year)) / (max(year) - min(year)) AS rate
    FROM ${coverage}
    JOIN (SELECT unnest([2020, 2030, 2040]) AS period_start)
      ON year BETWEEN period_start AND period_start + 10
    GROUP BY ALL
    HAVING count(*) > 1)
SELECT * EXCLUDE (is_baseline),
       max(rate) FILTER (is_baseline) OVER (PARTITION BY country, indicator, period_start)
           AS baseline_rate,
       CASE WHEN baseline_rate IS NOT NULL THEN rate / greatest(baseline_rate, 0.1) END AS factor
FROM rates
