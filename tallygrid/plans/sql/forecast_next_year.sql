-- uses: area_cells
SELECT area_code, indicator_code, count(*) AS cell_count, forecast_year,
       regr_intercept(value, year - forecast_year) AS forecast
FROM (SELECT *, max(year::BIGINT) OVER () + 1 AS forecast_year FROM area_cells)
GROUP BY area_code, indicator_code, forecast_year
HAVING count(*) >= 3
