-- Each record of each archived export, numbered and split into cells.
WITH files AS (
    -- A carriage return that ends no line is text. It is hidden while the lines are found.
    SELECT file_name,
           regexp_extract_all(
               replace(replace(regexp_replace(content, '^\x{FEFF}', ''), chr(13), chr(1)),
                       chr(1) || chr(10), chr(13) || chr(10)),
               '(?:[^"\r\n]|"[^"]*")+') AS records
    FROM export_files
    WHERE ends_with(file_name, '.csv')),
records AS (
    SELECT file_name, (generate_subscripts(records, 1) - 1)::INTEGER AS row_no,
           regexp_extract_all(',' || replace(unnest(records), chr(1), chr(13)),
                              ',((?:[^",]|"[^"]*")*)', 1) AS written
    FROM files)
SELECT file_name, row_no, len(written)::INTEGER AS cell_count,
       [nullif(CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"')
                    ELSE cell END, '') FOR cell IN written] AS cells
FROM records
