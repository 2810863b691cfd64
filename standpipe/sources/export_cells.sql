-- Every place in the grid of each export, with its cell, its record's year and its headers.
WITH records AS (
    SELECT *,
           CASE WHEN row_no >= 6 AND regexp_full_match(cells[1], '[0-9]{4}(\.0)?')
                THEN cells[1][1:4]::INTEGER END AS year,
           max(cell_count) OVER (PARTITION BY file_name) AS width
    FROM ${export_records}),
cells AS (
    SELECT file_name, row_no, year, cell_count, unnest(range(width))::INTEGER AS col_no,
           unnest(cells) AS cell
    FROM records),
headed AS (
    SELECT *,
           max(cell) FILTER (row_no = 0) OVER own_column AS indicator_code,
           max(cell) FILTER (row_no = 1) OVER own_column AS country,
           max(cell) FILTER (row_no = 2) OVER own_column AS status,
           max(cell) FILTER (row_no = 4) OVER own_column AS unit,
           max(cell) FILTER (row_no = 5) OVER own_column AS scenario_code
    FROM cells
    WINDOW own_column AS (PARTITION BY file_name, col_no))
SELECT *, col_no > 0 AND indicator_code || country || scenario_code IS NOT NULL AS in_data_column
FROM headed
