-- uses: quantile_graded_rows
WITH yearly AS (
    SELECT *, count(*) OVER (PARTITION BY indicator_code, year) AS in_year,
           rank() OVER (PARTITION BY indicator_code, year ORDER BY value) - 1 AS smaller_in_year
    FROM quantile_graded_rows
)
SELECT indicator_code, year, count(*) AS row_count,
       quantile_cont(value, 0.7) AS threshold_grade_a,
       quantile_cont(value, 0.55) AS threshold_grade_b,
       quantile_cont(value, 0.4) AS threshold_grade_c,
       count(*) FILTER (computed_grade <> CASE WHEN smaller_in_year > 0.7 * (in_year - 1) THEN 'A'
                                               WHEN smaller_in_year > 0.55 * (in_year - 1) THEN 'B'
                                               WHEN smaller_in_year > 0.4 * (in_year - 1) THEN 'C'
                                               ELSE 'D' END) AS regraded_count
FROM yearly
GROUP BY indicator_code, year
