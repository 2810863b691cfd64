SELECT * FROM (
    SELECT country, sheet, unnest(['total_basic', 'total_safe']) AS measure, year,
           unnest([total_basic, total_safe]) AS value
    FROM ${current_readings})
WHERE value IS NOT NULL
