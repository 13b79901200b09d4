-- uses: quantile_graded_rows, graded_rows
SELECT indicator_code, grade AS supplied_grade, computed_grade, count(*) AS row_count
FROM quantile_graded_rows JOIN graded_rows USING (row_no, indicator_code)
GROUP BY ALL
