-- uses: consolidate_panel, ranked_observations, year_ids, indicator_ids, area_ids
SELECT dim_year_id, dim_indicator_id, dim_area_id, value,
       CASE WHEN smaller > 0.7 * (n - 1) THEN 'A'
            WHEN smaller > 0.55 * (n - 1) THEN 'B'
            WHEN smaller > 0.4 * (n - 1) THEN 'C'
            WHEN smaller IS NOT NULL THEN 'D' END AS grade
FROM consolidate_panel
LEFT JOIN ranked_observations USING (area_code, indicator_code, year)
JOIN year_ids USING (year)
JOIN indicator_ids USING (indicator_code)
JOIN area_ids USING (area_code)
