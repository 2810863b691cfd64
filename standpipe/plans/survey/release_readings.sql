SELECT * FROM ${survey_readings}
QUALIFY row_number() OVER (PARTITION BY workbook_id, country, sheet, year ORDER BY row_no DESC) = 1
