WITH totals AS (
    SELECT country, indicator, scenario, sector, access_level, year,
           sum(value) FILTER (epoch(loaded_at) < epoch(DATE '2025-05-01')) AS early,
           bool_or(epoch(loaded_at) >= epoch(DATE '2025-05-01')) AS touched
    FROM ${progress_facts}
    GROUP BY ALL),
first_edition AS (
    SELECT country, indicator, scenario, sector, access_level,
           round_even((arg_max(early, year) - arg_min(early, year))
                      / nullif(count(early) - 1, 0) * 100, 0) / 100 + 0.0 AS previous_rate,
           CASE WHEN NOT bool_or(touched) THEN 'kept'
                WHEN count(early) = 0 THEN 'inserted' ELSE 'refreshed' END AS action
    FROM totals
    GROUP BY ALL)
SELECT country, indicator, scenario, sector, access_level, progress_rate, previous_rate, action
FROM ${progress_rate_report}
JOIN first_edition USING (country, indicator, scenario, sector, access_level)
