-- uses: load_dim_indicator
SELECT indicator_code, min(id) AS dim_indicator_id FROM load_dim_indicator GROUP BY indicator_code
