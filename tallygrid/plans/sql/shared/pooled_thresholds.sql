-- uses: scorable_rows
SELECT indicator_code,
       quantile_cont(value, 0.7) AS threshold_grade_a,
       quantile_cont(value, 0.55) AS threshold_grade_b,
       quantile_cont(value, 0.4) AS threshold_grade_c
FROM scorable_rows
GROUP BY indicator_code
