-- uses: area_cells
-- Each step between neighbouring values lies between all values below it and all above it.
WITH steps AS (
    SELECT *, value - lag(value, 1, value) OVER (spread ORDER BY value, row_no) AS step,
           row_number() OVER (spread ORDER BY value, row_no) - 1 AS below,
           count(*) OVER spread AS n
    FROM area_cells
    WHERE value >= 0
    WINDOW spread AS (PARTITION BY indicator_code, year)
)
SELECT indicator_code, year, count(*) AS cell_count,
       sum(step * below * (n - below)) / nullif(count(*) * sum(value), 0) AS gini,
       quantile_cont(value, 0.9) / nullif(quantile_cont(value, 0.1), 0) AS decile_ratio
FROM steps
GROUP BY indicator_code, year
