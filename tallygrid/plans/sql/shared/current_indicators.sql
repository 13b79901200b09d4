SELECT *
FROM master_indicator
WHERE indicator_code IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY indicator_code)
