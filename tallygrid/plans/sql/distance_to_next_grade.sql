-- uses: graded_cells, current_indicators
WITH steps AS (
    SELECT indicator_code, unnest(['A', 'B', 'C']) AS next_grade,
           unnest([threshold_grade_a, threshold_grade_b, threshold_grade_c]) AS target
    FROM current_indicators
)
SELECT area_code, c.indicator_code, year, value, grade, next_grade, target,
       target - value AS shortfall
FROM graded_cells c
LEFT JOIN steps s ON s.indicator_code = c.indicator_code AND next_grade < grade AND isfinite(target)
WHERE grade <> 'A'
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY target, next_grade) = 1
