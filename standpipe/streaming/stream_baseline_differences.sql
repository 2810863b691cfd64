SELECT fact_id, base_fact_id, country, indicator, status, scenario, sector, access_level, year,
       value - base AS absolute_change, (value - base) / nullif(base, 0) * 100 AS percent_change
FROM ${milestone_pairs}
WHERE value IS NOT NULL AND base IS NOT NULL
