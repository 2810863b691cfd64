WITH totals AS (
    SELECT country, indicator, scenario, sector, access_level, year, sum(value) AS total,
           round_even(sum(value) * 100, 0) / 100 + 0.0 AS shown
    FROM ${current_facts}
    WHERE year BETWEEN 2030 AND 2050 AND contains(indicator, 'Access, percent of population')
      AND status IN ('Basic', 'SafelyManaged')
    GROUP BY ALL)
SELECT country, indicator, scenario, sector, access_level,
       CASE WHEN contains(indicator, 'WS') THEN 'Water + Sanitation'
            WHEN regexp_matches(indicator, 'WI|FW|Water') THEN 'Water'
            WHEN regexp_matches(indicator, 'SI|FS|Sanitation') THEN 'Sanitation'
            ELSE 'Base' END AS indicator_sector,
       CASE WHEN contains(scenario, '2050') THEN 2050
            WHEN contains(scenario, '2030') THEN 2030 END AS horizon,
       round_even((arg_max(total, year) - arg_min(total, year))
           / nullif(max(year) - min(year), 0) * 100, 0) / 100 + 0.0 AS progress_rate,
       max(shown) FILTER (year = 2030) AS y2030, max(shown) FILTER (year = 2031) AS y2031,
       max(shown) FILTER (year = 2032) AS y2032, max(shown) FILTER (year = 2033) AS y2033,
       max(shown) FILTER (year = 2034) AS y2034, max(shown) FILTER (year = 2035) AS y2035,
       max(shown) FILTER (year = 2036) AS y2036, max(shown) FILTER (year = 2037) AS y2037,
       max(shown) FILTER (year = 2038) AS y2038, max(shown) FILTER (year = 2039) AS y2039,
       max(shown) FILTER (year = 2040) AS y2040, max(shown) FILTER (year = 2041) AS y2041,
       max(shown) FILTER (year = 2042) AS y2042, max(shown) FILTER (year = 2043) AS y2043,
       max(shown) FILTER (year = 2044) AS y2044, max(shown) FILTER (year = 2045) AS y2045,
       max(shown) FILTER (year = 2046) AS y2046, max(shown) FILTER (year = 2047) AS y2047,
       max(shown) FILTER (year = 2048) AS y2048, max(shown) FILTER (year = 2049) AS y2049,
       max(shown) FILTER (year = 2050) AS y2050
FROM totals
GROUP BY country, indicator, scenario, sector, access_level
