-- Each delivered cell once, with its indicator code cleaned and its scenario code classified.
SELECT DISTINCT *, regexp_replace(indicator_code, '\[[0-9]+\]', '', 'g') AS plain_code,
       CASE WHEN contains(scenario_code, 'WS') THEN 'Water + Sanitation'
            WHEN regexp_matches(scenario_code, 'WI|FW|Water') THEN 'Water'
            WHEN regexp_matches(scenario_code, 'SI|FS|Sanitation') THEN 'Sanitation'
            ELSE 'Base' END AS sector
FROM forecast_cells
