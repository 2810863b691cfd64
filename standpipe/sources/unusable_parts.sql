-- The files, columns and records of the archived exports that yield no points.
WITH cells AS ${export_cells},
files AS (
    SELECT f.file_name, count(cell) AS cells,
           CASE WHEN count(row_no) = 0 THEN 'empty'
                WHEN NOT bool_or(in_data_column) THEN 'no_data_column'
                WHEN count(year) = 0 THEN 'no_year_record' END AS reason
    FROM export_files f
    LEFT JOIN cells USING (file_name)
    WHERE ends_with(f.file_name, '.csv')
    GROUP BY f.file_name),
filled AS (
    SELECT * FROM cells
    WHERE cell IS NOT NULL AND file_name IN (SELECT file_name FROM files WHERE reason IS NULL))
SELECT file_name, 'file' AS part, NULL::INTEGER AS position, reason, cells
FROM files
WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, 'column', col_no,
       CASE WHEN indicator_code IS NULL THEN 'no_indicator'
            WHEN country IS NULL THEN 'no_country' ELSE 'no_scenario' END, count(*)
FROM filled
WHERE col_no > 0 AND NOT in_data_column
GROUP BY ALL
UNION ALL
SELECT file_name, 'record', row_no,
       CASE WHEN min(col_no) > 0 THEN 'no_year' ELSE 'bad_year' END, count(*)
FROM filled
WHERE row_no >= 6 AND year IS NULL
GROUP BY file_name, row_no
