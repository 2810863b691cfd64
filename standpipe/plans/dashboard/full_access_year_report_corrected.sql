WITH totals AS (
    SELECT country, indicator, year, sum(value) AS total
    FROM ${current_facts}
    WHERE scenario = 'Base' AND year <= 2051 AND status IN ('Basic', 'SafelyManaged')
    GROUP BY ALL),
crossings AS (
    SELECT country, indicator, min(year) AS first_year FROM totals WHERE total > 99 GROUP BY ALL),
wanted AS (
    SELECT line_no, coalesce(nullif(trim(l.label, ' '), ''), old_name) AS country,
           unnest((SELECT list(indicator) FROM ${access_indicators})) AS indicator
    FROM country_lookup
    JOIN ${labels_in_force} l ON l.kind = 'country' AND l.code = old_name
    WHERE old_name <> '')
SELECT w.line_no, w.indicator, w.country, c.first_year,
       coalesce(c.first_year::VARCHAR, 'after 2051') AS year_text,
       split_part(w.indicator, ' ', 1) AS sector
FROM wanted w
LEFT JOIN crossings c ON c.country = replace(w.country, ';', '') AND c.indicator = w.indicator
