WITH gains AS (
    SELECT *, coverage - max(coverage) FILTER (is_baseline) OVER (
               PARTITION BY country, indicator, year) AS gain
    FROM ${coverage}
    WHERE year IN (2030, 2050))
SELECT indicator, scenario, sector, access_level, year,
       (row_number() OVER (field ORDER BY gain DESC, country))::INT AS place, country, gain,
       count(*) OVER field AS countries_ranked
FROM gains
WHERE NOT is_baseline AND gain IS NOT NULL
WINDOW field AS (PARTITION BY indicator, scenario, sector, access_level, year)
QUALIFY place <= 3
