WITH known AS (
    SELECT *, dense_rank() OVER (
               ORDER BY country, indicator, status, scenario, sector, access_level) AS series
    FROM ${current_facts}
    WHERE year BETWEEN 2000 AND 2100),
axis AS (
    SELECT series, unnest(range(min(year), max(year) + 1))::INT AS year FROM known GROUP BY series)
SELECT a.country, a.indicator, a.status, a.scenario, a.sector, a.access_level, x.year,
       CASE WHEN a.year = x.year THEN a.value
            ELSE a.value + (b.value - a.value) * ((x.year - a.year) / (b.year - a.year))
       END AS value,
       a.year <> x.year AS filled
FROM axis x
ASOF JOIN known a ON a.series = x.series AND x.year >= a.year
ASOF JOIN known b ON b.series = x.series AND x.year <= b.year
