-- The labelled points of the archived exports, before zero filling and running totals.
WITH labels AS (SELECT kind, code, nullif(label, '') AS label FROM ${labels_in_force} WHERE code <> ''),
points AS (
    SELECT *, regexp_replace(indicator_code, '\[[0-9]+\]', '', 'g') AS plain_code,
           replace(scenario_code, ';', '') AS plain_scenario, replace(cell, ';', '') AS digits,
           CASE WHEN contains(scenario_code, 'WS') THEN 'Water + Sanitation'
                WHEN regexp_matches(scenario_code, 'WI|FW|Water') THEN 'Water'
                WHEN regexp_matches(scenario_code, 'SI|FS|Sanitation') THEN 'Sanitation'
                ELSE 'Base' END AS sector,
           CASE WHEN regexp_matches(scenario_code, 'ALB|BS') THEN 'ALB'
                WHEN contains(scenario_code, 'SM') THEN 'SM'
                WHEN contains(scenario_code, 'Base') THEN 'Base'
                ELSE 'Unknown' END AS access_level
    FROM ${export_cells}
    WHERE in_data_column AND year <= 2051),
labelled AS (
    SELECT p.* REPLACE (coalesce(c.label, p.country) AS country),
           coalesce(i.label, plain_code) AS indicator,
           replace(coalesce(s.label, plain_scenario), ';', '') AS scenario
    FROM points p
    JOIN labels c ON c.kind = 'country' AND c.code = p.country
    LEFT JOIN labels i ON i.kind = 'indicator' AND i.code = plain_code
    LEFT JOIN labels s ON s.kind = 'scenario' AND s.code = plain_scenario)
SELECT file_name, row_no, col_no,
       CASE WHEN regexp_full_match(digits, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(try_cast(digits AS DOUBLE))
            THEN try_cast(digits AS DOUBLE) END AS cell_value,
       year, replace(indicator, ';', '') AS indicator, nullif(replace(unit, ';', ''), '') AS unit,
       nullif(replace(status, ';', ''), '') AS status, replace(country, ';', '') AS country,
       scenario, sector, access_level,
       CASE WHEN contains(scenario, '2050') THEN 2050
            WHEN contains(scenario, '2030') THEN 2030 END AS horizon,
       replace(indicator, ';', '') IN ('Water Services, Expenditure, Capital',
                                       'Sanitation Services, Expenditure, Capital',
                                       'GDP (MER)', 'GDP (PPP)') AS accumulated
FROM labelled
WHERE NOT regexp_matches(lower(indicator), 'water|sanitation') OR scenario_code = 'Base'
   OR contains(indicator, sector)
