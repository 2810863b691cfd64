WITH readings AS ${release_readings},
releases AS (
    SELECT country, sheet, workbook_id,
           lag(workbook_id) OVER (
               PARTITION BY country, sheet ORDER BY max(published_at), workbook_id
           ) AS previous_workbook_id
    FROM readings
    GROUP BY country, sheet, workbook_id),
figures AS (
    SELECT p.country, p.sheet, p.workbook_id, r.year, p.previous_workbook_id,
           max(total_basic) FILTER (r.workbook_id = p.previous_workbook_id) AS old_value,
           max(total_basic) FILTER (r.workbook_id = p.workbook_id) AS new_value
    FROM releases p
    JOIN readings r ON r.country = p.country AND r.sheet = p.sheet
    WHERE p.previous_workbook_id IS NOT NULL
    GROUP BY ALL)
SELECT country, sheet, workbook_id, year, previous_workbook_id,
       CASE WHEN old_value IS NULL THEN 'added'
            WHEN new_value IS NULL THEN 'withdrawn' ELSE 'revised' END AS kind,
       old_value, new_value, new_value - old_value AS revision
FROM figures
WHERE old_value IS DISTINCT FROM new_value
