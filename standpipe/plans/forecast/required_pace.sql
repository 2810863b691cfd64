WITH baseline AS (SELECT * FROM ${coverage} WHERE is_baseline)
SELECT t.country, t.indicator, t.year AS target_year,
       (t.coverage - s.coverage) / (t.year - 2020) AS baseline_rate,
       greatest((99 - s.coverage) / (t.year - 2020), 0) AS required_rate,
       required_rate / greatest(baseline_rate, 0.1) AS acceleration,
       greatest(99 - t.coverage, 0) / 100 * p.population AS shortfall_millions
FROM baseline t
LEFT JOIN ${population} p USING (country, scenario, sector, access_level, year)
JOIN baseline s ON s.country = t.country AND s.indicator = t.indicator AND s.year = 2020
WHERE t.year IN (2030, 2050)
