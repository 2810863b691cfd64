WITH totals AS (
    SELECT country, indicator, scenario, sector, access_level, year, sum(value) AS total,
           round_even(sum(value) * 100, 0) / 100 + 0.0 AS shown
    FROM ${progress_facts}
    GROUP BY ALL)
SELECT country, indicator, scenario, sector, access_level,
       CASE WHEN contains(indicator, 'WS') THEN 'Water + Sanitation'
            WHEN regexp_matches(indicator, 'WI|FW|Water') THEN 'Water'
            WHEN regexp_matches(indicator, 'SI|FS|Sanitation') THEN 'Sanitation'
            ELSE 'Base' END AS indicator_sector,
       CASE WHEN contains(scenario, '2050') THEN 2050
            WHEN contains(scenario, '2030') THEN 2030 END AS horizon,
       round_even((arg_max(total, year) - arg_min(total, year)) / nullif(count(*) - 1, 0) * 100, 0)
           / 100 + 0.0 AS progress_rate,
       max(shown) FILTER (year = 2020) AS y2020, max(shown) FILTER (year = 2021) AS y2021,
       max(shown) FILTER (year = 2022) AS y2022, max(shown) FILTER (year = 2023) AS y2023,
       max(shown) FILTER (year = 2024) AS y2024, max(shown) FILTER (year = 2025) AS y2025,
       max(shown) FILTER (year = 2026) AS y2026, max(shown) FILTER (year = 2027) AS y2027,
       max(shown) FILTER (year = 2028) AS y2028, max(shown) FILTER (year = 2029) AS y2029,
       max(shown) FILTER (year = 2030) AS y2030
FROM totals
GROUP BY country, indicator, scenario, sector, access_level
