WITH served AS (
    SELECT *, coverage / 100 * population AS people
    FROM ${coverage} JOIN ${population} USING (country, scenario, sector, access_level, year)
    WHERE year IN (2030, 2050)),
capital AS (
    SELECT * FROM ${yearly_scenario_differences}
    WHERE indicator = sector || ' Services, Expenditure, Capital'),
extras AS (
    SELECT s.country, s.scenario, s.sector, s.access_level, s.year AS target_year,
           s.people - b.people AS extra_millions, sum(c.absolute_change) AS extra_billions
    FROM served s
    JOIN served b
      ON b.is_baseline AND b.country = s.country AND b.indicator = s.indicator AND b.year = s.year
    LEFT JOIN capital c
      ON c.country = s.country AND c.scenario = s.scenario AND c.sector = s.sector
     AND c.access_level = s.access_level AND c.year BETWEEN 2020 AND s.year
    WHERE s.sector = s.service
    GROUP BY ALL)
SELECT *, CASE WHEN extra_millions >= 0.000001 THEN 1000 * extra_billions / extra_millions
          END AS dollars_per_person
FROM extras
