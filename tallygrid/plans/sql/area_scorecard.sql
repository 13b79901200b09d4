-- uses: positioned_cells
SELECT area_code, year, category_id, count(*) AS indicator_count, avg(q_position) AS score,
       min(q_position) AS lowest_position, max(q_position) AS highest_position
FROM positioned_cells
JOIN (SELECT * FROM dim_indicator QUALIFY id = min(id) OVER (PARTITION BY indicator_code))
    USING (indicator_code)
WHERE category_id IS NOT NULL
GROUP BY area_code, year, category_id
