SELECT row_no, area_code, indicator_code, year, value,
       count(*) OVER (PARTITION BY indicator_code) AS n,
       rank() OVER (PARTITION BY indicator_code ORDER BY value) - 1 AS smaller
FROM staged_panel
WHERE area_code <> 0 AND indicator_code IS NOT NULL AND year IS NOT NULL AND isfinite(value)
