SELECT country, sheet, measure, count(*)::INT AS observations, regr_slope(value, year) AS slope,
       least(greatest(regr_intercept(value, year - 2030), 0), 100) AS projected_2030,
       round(projected_2030, 6) >= 99 AS on_track
FROM ${total_readings}
GROUP BY country, sheet, measure
HAVING count(*) > 1
