-- uses: load_graded_warehouse, load_percentile_warehouse, year_ids, indicator_ids, area_ids
SELECT area_code, indicator_code, year, graded.*, grade_index AS q_position
FROM load_graded_warehouse graded
JOIN year_ids USING (dim_year_id)
JOIN indicator_ids USING (dim_indicator_id)
JOIN area_ids ON dim_area_id = dim_location_id
LEFT JOIN load_percentile_warehouse USING (dim_year_id, dim_indicator_id, dim_area_id)
