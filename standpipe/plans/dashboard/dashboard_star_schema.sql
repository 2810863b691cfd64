WITH key_tables AS ${dashboard_key_tables}
SELECT fact_id, c.number AS country_key, s.number AS sector_key, m.number AS commitment_key,
       (CASE access_level WHEN 'Base' THEN 1 WHEN 'SM' THEN 2 WHEN 'ALB' THEN 3 END)::BIGINT
           AS access_level_key,
       (CASE WHEN year BETWEEN 2000 AND 2100 THEN year - 1999 END)::BIGINT AS year_key,
       indicator, status, unit, value
FROM ${current_facts} f
JOIN key_tables c ON c.dimension = 'country' AND c.label = f.country
JOIN key_tables s ON s.dimension = 'sector' AND s.label = f.sector
JOIN key_tables m ON m.dimension = 'commitment' AND m.label = f.scenario
