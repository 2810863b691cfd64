-- Baseline coverage minus observed coverage, wherever there are both.
SELECT r.country, r.sheet, r.year, c.coverage - r.total_basic AS miss
FROM ${current_readings} r
JOIN ${coverage} c
  ON c.is_baseline AND c.country = r.country AND c.service = r.sheet AND c.year = r.year
WHERE r.total_basic IS NOT NULL
