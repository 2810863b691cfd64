WITH labels AS (
    SELECT 'country' AS dimension, country AS label FROM forecast_facts
    UNION SELECT 'sector', sector FROM forecast_facts
    UNION SELECT 'commitment', scenario FROM forecast_facts)
SELECT dimension, label,
       row_number() OVER (PARTITION BY dimension ORDER BY lower(label), label) AS number
FROM labels
UNION ALL SELECT 'access_level', 'Base', 1
UNION ALL SELECT 'access_level', 'Safely Managed', 2
UNION ALL SELECT 'access_level', 'At Least Basic', 3
UNION ALL SELECT 'year', range::VARCHAR, range - 1999 FROM range(2000, 2101)
