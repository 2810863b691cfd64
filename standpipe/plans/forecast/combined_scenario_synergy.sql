WITH effects AS (
    SELECT country, indicator, status, scenario, access_level, year,
           max(absolute_change) FILTER (sector = 'Water') AS water_effect,
           max(absolute_change) FILTER (sector = 'Sanitation') AS sanitation_effect,
           max(absolute_change) FILTER (sector = 'Water + Sanitation') AS combined_effect
    FROM ${yearly_scenario_differences}
    GROUP BY ALL)
SELECT *, combined_effect - (water_effect + sanitation_effect) AS synergy
FROM effects
WHERE synergy IS NOT NULL
