WITH rates AS ${progress_rate_report},
base AS (
    SELECT country, indicator, progress_rate AS base_rate
    FROM rates
    WHERE scenario = 'Base'
    QUALIFY row_number() OVER (PARTITION BY country, indicator ORDER BY sector, access_level) = 1)
SELECT country, indicator, scenario, sector, access_level, indicator_sector, horizon,
       CASE WHEN base_rate IS NOT NULL
            THEN round_even(progress_rate / greatest(base_rate, 0.1) * 100, 0) / 100 + 0.0
       END AS factor
FROM rates JOIN base USING (country, indicator)
WHERE scenario <> 'Base'
