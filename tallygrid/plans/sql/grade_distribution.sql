-- uses: graded_cells, stored_areas
SELECT region_code, indicator_code, year, count(*) AS cell_count,
       count(*) FILTER (grade = 'A') AS a_count, count(*) FILTER (grade = 'B') AS b_count,
       count(*) FILTER (grade = 'C') AS c_count, count(*) FILTER (grade = 'D') AS d_count
FROM graded_cells JOIN stored_areas USING (area_code)
GROUP BY region_code, indicator_code, year
