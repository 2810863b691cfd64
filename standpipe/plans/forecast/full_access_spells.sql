WITH marked AS (
    SELECT *, lead(year) OVER trajectory AS next_year,
           coverage > 99 AND coalesce(lag(coverage) OVER trajectory, 0) <= 99 AS starts
    FROM ${coverage}
    WINDOW trajectory AS (
        PARTITION BY country, indicator, scenario, sector, access_level ORDER BY year)),
numbered AS (
    SELECT *, (count(*) FILTER (starts) OVER (
               PARTITION BY country, indicator, scenario, sector, access_level ORDER BY year
           ))::INT AS spell_no
    FROM marked
    WHERE coverage > 99)
SELECT country, indicator, scenario, sector, access_level, spell_no, min(year) AS start_year,
       max(year) AS end_year, count(*)::INT AS observations, min(coverage) AS min_coverage,
       last(next_year ORDER BY year) AS relapse_year
FROM numbered
GROUP BY ALL
