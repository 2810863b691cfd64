SELECT file_id, row_no, col_no, left(year_text, 4)::INT AS year, plain_code AS indicator_code,
       country, status, unit, scenario_code,
       try_cast(regexp_extract(
           replace(cell, ';', ''),
           '\A *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *\z', 1) AS DOUBLE) AS value
FROM ${distinct_cells}
WHERE plain_code IS NOT NULL AND country IS NOT NULL AND scenario_code IS NOT NULL
  AND regexp_full_match(year_text, '[0-9]{4}(\.0)?')
