SELECT * FROM ${survey_readings}
QUALIFY row_number() OVER (
    PARTITION BY country, sheet, year ORDER BY published_at DESC, workbook_id DESC, row_no DESC) = 1
