-- uses: load_dim_year
SELECT year, min(id) AS dim_year_id FROM load_dim_year GROUP BY year
