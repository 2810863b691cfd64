WITH covered AS ${coverage}
SELECT s.country, s.indicator, s.scenario, s.sector, s.access_level, s.year, s.coverage,
       min(b.year) FILTER (b.coverage >= s.coverage) AS baseline_year,
       min(b.year - s.year) FILTER (b.coverage >= s.coverage) AS years_ahead
FROM covered s
JOIN covered b ON b.is_baseline AND b.country = s.country AND b.indicator = s.indicator
WHERE NOT s.is_baseline
GROUP BY ALL
