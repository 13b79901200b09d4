-- uses: scorable_rows, pooled_thresholds
SELECT row_no, p.area_code, p.indicator_code, p.year,
       CASE WHEN isfinite(p.value) THEN p.value END AS value,
       n AS group_size, smaller + 1 AS value_rank, 100 * smaller / nullif(n - 1, 0) AS q_position,
       threshold_grade_a, threshold_grade_b, threshold_grade_c
FROM staged_panel p
LEFT JOIN scorable_rows s USING (row_no)
LEFT JOIN pooled_thresholds t ON t.indicator_code = s.indicator_code
