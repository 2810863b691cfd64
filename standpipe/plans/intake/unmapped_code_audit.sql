WITH cells AS ${distinct_cells},
labels AS ${labels_in_force},
codes AS (
    SELECT 'indicator' AS kind, plain_code AS code, file_id FROM cells
    UNION ALL SELECT 'scenario', replace(scenario_code, ';', ''), file_id FROM cells
    UNION ALL SELECT 'country', country, file_id FROM cells),
volumes AS (
    SELECT kind, code, count(*) AS cells, count(DISTINCT file_id) AS files
    FROM codes WHERE code IS NOT NULL GROUP BY ALL)
SELECT v.kind, v.code, l.code IS NOT NULL AS listed, v.cells, v.files,
       (SELECT min(s.code) FROM labels s
        WHERE s.kind = v.kind AND s.label IS NOT NULL
          AND lower(trim(replace(s.code, ';', ''), ' '))
              = lower(trim(replace(v.code, ';', ''), ' '))
       ) AS suggestion
FROM volumes v LEFT JOIN labels l ON l.kind = v.kind AND l.code = v.code
WHERE l.label IS NULL
