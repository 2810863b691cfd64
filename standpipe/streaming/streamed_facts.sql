-- The facts that a stream of the archived exports ends up with: none is accumulated.
SELECT file_name, row_no, col_no, coalesce(cell_value, 0) AS value, year, indicator, unit, status,
       country, scenario, sector, access_level, horizon
FROM ${exported_facts}
