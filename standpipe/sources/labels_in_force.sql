-- The label on each code's last line, for all three lookups.
SELECT kind, code, label
FROM (
    SELECT 'country' AS kind, line_no, old_name AS code, new_name AS label FROM country_lookup
    UNION ALL SELECT 'indicator', line_no, code, label FROM indicator_lookup
    UNION ALL SELECT 'scenario', line_no, code, label FROM scenario_lookup)
WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, code ORDER BY line_no DESC) = 1
