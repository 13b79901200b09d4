-- uses: area_cells
SELECT indicator_code, count(*) AS cell_count,
       quantile_cont(value, 0.7) AS threshold_grade_a,
       quantile_cont(value, 0.55) AS threshold_grade_b,
       quantile_cont(value, 0.4) AS threshold_grade_c
FROM area_cells
GROUP BY indicator_code
