-- uses: current_indicators
SELECT p.row_no, area_code, indicator_code, year,
       CASE WHEN isfinite(p.value) THEN p.value END AS value,
       CASE WHEN p.value IS NULL OR NOT isfinite(p.value) OR area_code = 0 THEN NULL
            WHEN p.value > threshold_grade_a THEN 'A'
            WHEN p.value > threshold_grade_b THEN 'B'
            WHEN p.value > threshold_grade_c THEN 'C'
            ELSE 'D' END AS grade
FROM staged_panel p JOIN current_indicators USING (indicator_code)
WHERE area_code IS NOT NULL AND year IS NOT NULL
