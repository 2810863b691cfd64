WITH readings AS ${current_readings},
wanted AS (
    SELECT country, sheet, unnest((SELECT list(DISTINCT year) FROM readings)) AS year
    FROM (SELECT DISTINCT country, sheet FROM readings))
SELECT w.country, w.sheet, w.year, b.total_basic, b.year AS basic_year, s.total_safe,
       s.year AS safe_year
FROM wanted w
ASOF LEFT JOIN (SELECT * FROM readings WHERE total_basic IS NOT NULL) b
  ON b.country = w.country AND b.sheet = w.sheet AND w.year >= b.year
ASOF LEFT JOIN (SELECT * FROM readings WHERE total_safe IS NOT NULL) s
  ON s.country = w.country AND s.sheet = w.sheet AND w.year >= s.year
