-- uses: scorable_rows
-- A value exceeds the quantile at position p * (n - 1) if more values than that are smaller.
SELECT *,
       CASE WHEN smaller > 0.7 * (n - 1) THEN 'A'
            WHEN smaller > 0.55 * (n - 1) THEN 'B'
            WHEN smaller > 0.4 * (n - 1) THEN 'C'
            ELSE 'D' END AS computed_grade
FROM scorable_rows
