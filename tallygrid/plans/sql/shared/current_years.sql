SELECT *
FROM master_year
WHERE year IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY year)
