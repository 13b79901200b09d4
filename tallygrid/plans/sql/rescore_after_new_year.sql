-- uses: scorable_rows
SELECT row_no, area_code, indicator_code, year,
       100 * (rank() OVER (PARTITION BY indicator_code ORDER BY value) - 1)
           / nullif(count(*) OVER (PARTITION BY indicator_code) - 1, 0) AS old_position,
       100 * smaller / nullif(n - 1, 0) AS new_position
FROM scorable_rows
WHERE year < (SELECT max(year) FROM scorable_rows)
