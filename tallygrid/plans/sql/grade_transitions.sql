-- uses: graded_cells
SELECT indicator_code, a.grade AS from_grade, b.grade AS to_grade, count(*) AS move_count,
       count(*) / sum(count(*)) OVER (PARTITION BY indicator_code, a.grade) AS move_share
FROM graded_cells a JOIN graded_cells b USING (area_code, indicator_code)
WHERE b.year = a.year::BIGINT + 1
GROUP BY indicator_code, a.grade, b.grade
