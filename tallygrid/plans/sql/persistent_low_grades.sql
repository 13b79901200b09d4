-- uses: graded_cells
WITH starts AS (
    SELECT *, lag(year) OVER series IS DISTINCT FROM year::BIGINT - 1 AS is_start
    FROM graded_cells
    WHERE grade = 'D'
    WINDOW series AS (PARTITION BY area_code, indicator_code ORDER BY year)
), runs AS (
    SELECT *, max(year) FILTER (is_start) OVER series AS first_year
    FROM starts
    WINDOW series AS (PARTITION BY area_code, indicator_code ORDER BY year)
)
SELECT area_code, indicator_code, first_year, max(year) AS last_year,
       count(*)::INTEGER AS year_count, max(value) AS best_value
FROM runs
GROUP BY area_code, indicator_code, first_year
HAVING count(*) >= 3
