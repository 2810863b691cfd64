WITH priced AS (
    SELECT *, round(extra_billions, 8) AS price, round(extra_millions, 8) AS people
    FROM ${cost_per_person_served}
    WHERE extra_billions IS NOT NULL)
SELECT country, scenario, sector, access_level, target_year, extra_billions, extra_millions,
       (dense_rank() OVER (PARTITION BY country, sector, target_year ORDER BY price))::INT
           AS frontier_rank
FROM priced o
WHERE NOT EXISTS (
    SELECT 1 FROM priced r
    WHERE r.country = o.country AND r.sector = o.sector AND r.target_year = o.target_year
      AND r.price <= o.price AND r.people >= o.people
      AND (r.price < o.price OR r.people > o.people))
