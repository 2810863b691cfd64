SELECT country, sheet, count(*)::INT AS years_compared, avg(miss) AS bias,
       sqrt(avg(miss * miss)) AS rmse, first(year ORDER BY abs(miss) DESC, year) AS worst_year
FROM ${forecast_errors}
GROUP BY ALL
