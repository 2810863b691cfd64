-- The fact table of the archived exports under the faithful settings.
SELECT file_name, row_no, col_no,
       coalesce(CASE WHEN accumulated THEN sum(cell_value) OVER so_far ELSE cell_value END, 0) AS value,
       year, indicator, unit, status, country, scenario, sector, access_level, horizon
FROM ${exported_facts}
WINDOW so_far AS (PARTITION BY country, indicator, scenario ORDER BY file_name, row_no, col_no)
