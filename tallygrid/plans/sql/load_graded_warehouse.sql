-- uses: consolidate_panel, current_indicators, year_ids, indicator_ids, area_ids
SELECT dim_year_id, dim_indicator_id, dim_area_id AS dim_location_id, value,
       CASE WHEN value IS NULL OR area_code = '00' THEN NULL
            WHEN value > threshold_grade_a THEN 'A'
            WHEN value > threshold_grade_b THEN 'B'
            WHEN value > threshold_grade_c THEN 'C'
            ELSE 'D' END AS relative_value
FROM consolidate_panel
JOIN current_indicators USING (indicator_code)
JOIN year_ids USING (year)
JOIN indicator_ids USING (indicator_code)
JOIN area_ids USING (area_code)
