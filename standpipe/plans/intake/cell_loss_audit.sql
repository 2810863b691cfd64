WITH labelled AS (
    SELECT c.*, coalesce(l.label, c.plain_code) AS indicator, replace(cell, ';', '') AS digits
    FROM ${distinct_cells} c
    LEFT JOIN ${labels_in_force} l ON l.kind = 'indicator' AND l.code = c.plain_code),
judged AS (
    SELECT file_id,
           CASE WHEN indicator_code IS NULL OR country IS NULL OR scenario_code IS NULL
                    THEN 'bad_header'
                WHEN NOT regexp_full_match(coalesce(year_text, ''), '[0-9]{4}(\.0)?')
                    THEN 'bad_year'
                WHEN country NOT IN (SELECT old_name FROM country_lookup WHERE old_name IS NOT NULL)
                    THEN 'unlisted_country'
                WHEN try_cast(year_text AS DOUBLE) > 2051 THEN 'after_end_year'
                WHEN regexp_matches(lower(indicator), 'water|sanitation')
                     AND scenario_code <> 'Base' AND NOT contains(indicator, sector)
                    THEN 'other_sector'
                WHEN regexp_full_match(
                         digits, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                     AND isfinite(try_cast(digits AS DOUBLE)) THEN 'kept'
                ELSE 'zero_filled' END AS outcome
    FROM labelled)
SELECT file_id, outcome, count(*) AS cells,
       count(*) / sum(count(*)) OVER (PARTITION BY file_id) AS share
FROM judged
GROUP BY file_id, outcome
