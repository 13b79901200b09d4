-- uses: graded_rows, year_ids, indicator_ids, area_ids
SELECT dim_year_id, dim_indicator_id, dim_area_id AS dim_location_id, value, grade AS relative_value
FROM graded_rows g
JOIN year_ids y ON y.year::INTEGER = g.year
JOIN indicator_ids USING (indicator_code)
JOIN area_ids a ON a.area_code::BIGINT = g.area_code
