WITH gaps AS (
    SELECT country, sheet, min(year) AS first_year, max(year) AS last_year,
           arg_max(gap, year) AS last_gap,
           (arg_max(gap, year) - arg_min(gap, year)) / nullif(max(year) - min(year), 0)
               AS gap_change_per_year
    FROM (SELECT *, urban_basic - rural_basic AS gap FROM ${current_readings})
    WHERE gap IS NOT NULL
    GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY sheet ORDER BY last_gap DESC) AS gap_rank FROM gaps
