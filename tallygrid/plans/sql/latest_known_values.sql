-- uses: area_cells
SELECT area_code, indicator_code, as_of_year,
       arg_max(value, year) AS value, max(year) AS value_year,
       as_of_year::BIGINT - max(year) AS age_years
FROM area_cells JOIN (SELECT DISTINCT year AS as_of_year FROM dim_year) ON year <= as_of_year
GROUP BY area_code, indicator_code, as_of_year
