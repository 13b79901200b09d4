-- uses: export_threshold_report, quantile_graded_rows, year_ids, area_ids
WITH loaded AS (
    SELECT indicator_code, computed_grade AS grade
    FROM quantile_graded_rows
    WHERE year IN (SELECT year::INTEGER FROM year_ids)
      AND area_code IN (SELECT area_code::BIGINT FROM area_ids)
), sheet AS (
    SELECT row_number() OVER (ORDER BY row_no) AS line_no,
           nullif(indicator_code, '') AS indicator_code,
           nullif(indicator_name, '') AS indicator_name, nullif(unit, '') AS unit,
           coalesce(computed_grade_a, if(isfinite(threshold_grade_a), threshold_grade_a, NULL))
               AS threshold_grade_a,
           coalesce(computed_grade_b, if(isfinite(threshold_grade_b), threshold_grade_b, NULL))
               AS threshold_grade_b,
           coalesce(computed_grade_c, if(isfinite(threshold_grade_c), threshold_grade_c, NULL))
               AS threshold_grade_c
    FROM export_threshold_report
)
SELECT sheet.*, count(*) FILTER (grade = 'A') AS a_count, count(*) FILTER (grade = 'B') AS b_count,
       count(*) FILTER (grade = 'C') AS c_count, count(*) FILTER (grade = 'D') AS d_count
FROM sheet LEFT JOIN loaded USING (indicator_code)
GROUP BY ALL
