-- Survey rows that have a country and a year, with their figures read as numbers.
SELECT workbook_id, sheet, row_no, published_at, country, world_region, year,
       try_cast(regexp_extract(
           COLUMNS('population_k|_basic|_safe'),
           '\A[<>]? *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *\z', 1) AS DOUBLE)
FROM survey_rows
WHERE country IS NOT NULL AND year IS NOT NULL
