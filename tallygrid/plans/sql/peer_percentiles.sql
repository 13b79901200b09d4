-- uses: area_cells, stored_areas
SELECT area_code, indicator_code, year, income_level_code, value, count(*) OVER peers AS peer_count,
       100 * (rank() OVER (peers ORDER BY value) - 1) / nullif(peer_count - 1, 0) AS peer_position
FROM area_cells JOIN stored_areas USING (area_code)
WHERE income_level_code <> '--EMPTY VALUE DATA--'
WINDOW peers AS (PARTITION BY indicator_code, year, income_level_code)
