WITH totals AS (
    SELECT country, indicator, year, sum(coalesce(value, 0)) AS total
    FROM forecast_facts
    WHERE scenario = 'Base' AND year <= 2051 AND status IN ('Basic', 'SafelyManaged')
    GROUP BY ALL),
crossings AS (
    SELECT country, indicator, min(year) AS first_year FROM totals WHERE total > 99 GROUP BY ALL),
wanted AS (
    SELECT line_no, old_name,
           unnest((SELECT list(indicator) FROM ${access_indicators})) AS indicator
    FROM country_lookup
    WHERE old_name IS NOT NULL)
SELECT w.line_no, w.indicator, coalesce(l.label, w.old_name) AS country, c.first_year,
       coalesce(c.first_year::VARCHAR, 'after 2100') AS year_text,
       split_part(w.indicator, ' ', 1) AS sector
FROM wanted w
LEFT JOIN ${labels_in_force} l ON l.kind = 'country' AND l.code = w.old_name
LEFT JOIN crossings c ON c.country = w.old_name AND c.indicator = w.indicator
