-- uses: clean_observations, ranked_observations, year_ids, indicator_ids, area_ids
SELECT dim_year_id, dim_indicator_id, dim_area_id, year, indicator_code, area_code, value,
       100 * smaller / nullif(n - 1, 0) AS grade_index
FROM clean_observations
LEFT JOIN ranked_observations USING (area_code, indicator_code, year)
JOIN year_ids USING (year)
JOIN indicator_ids USING (indicator_code)
JOIN area_ids USING (area_code)
