WITH labels AS ${labels_in_force},
facts AS ${current_facts},
wanted AS (
    SELECT DISTINCT replace(coalesce(label, code), ';', '') AS country,
           unnest((SELECT list(label) FROM labels WHERE kind = 'indicator' AND label IS NOT NULL))
               AS indicator
    FROM labels WHERE kind = 'country'),
found AS (
    SELECT f.country, f.indicator, list(f.year) FILTER (f.is_baseline) AS years,
           count(DISTINCT (f.scenario, f.sector, f.access_level)) FILTER (NOT f.is_baseline)
               AS variants,
           count(*) FILTER (b.fact_id IS NULL) AS orphans
    FROM facts f
    LEFT JOIN facts b
      ON b.is_baseline AND b.country = f.country AND b.indicator = f.indicator
     AND b.year = f.year AND b.status IS NOT DISTINCT FROM f.status
    GROUP BY ALL),
gaps AS (
    SELECT *, [y FOR y IN range(2019, 2051) IF NOT list_contains(coalesce(years, []), y)] AS missing
    FROM wanted LEFT JOIN found USING (country, indicator))
SELECT country, indicator, (32 - len(missing))::INT AS baseline_years,
       missing[1]::INT AS first_missing_year, coalesce(variants, 0) AS variants,
       coalesce(orphans, 0) AS orphan_values
FROM gaps
