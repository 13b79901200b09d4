SELECT *, printf('%02d', id) AS area_code
FROM master_area
WHERE id IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY id)
