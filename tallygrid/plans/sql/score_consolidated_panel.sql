-- uses: consolidate_panel
WITH scores AS (
    SELECT area_code, indicator_code, year,
           100 * (rank() OVER (pooled ORDER BY value) - 1) / nullif(count(*) OVER pooled - 1, 0)
               AS q_position,
           quantile_cont(value, 0.7) OVER pooled AS threshold_grade_a,
           quantile_cont(value, 0.55) OVER pooled AS threshold_grade_b,
           quantile_cont(value, 0.4) OVER pooled AS threshold_grade_c
    FROM consolidate_panel
    WHERE value IS NOT NULL AND area_code <> '00'
    WINDOW pooled AS (PARTITION BY indicator_code)
)
SELECT * FROM consolidate_panel LEFT JOIN scores USING (area_code, indicator_code, year)
