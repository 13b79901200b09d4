-- uses: pooled_thresholds
SELECT m.*, t.threshold_grade_a AS computed_grade_a, t.threshold_grade_b AS computed_grade_b,
       t.threshold_grade_c AS computed_grade_c
FROM master_indicator m LEFT JOIN pooled_thresholds t USING (indicator_code)
