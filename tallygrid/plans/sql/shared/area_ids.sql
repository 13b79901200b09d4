-- uses: load_dim_area
SELECT area_code, min(id) AS dim_area_id FROM load_dim_area GROUP BY area_code
