SELECT provinsi, count(*) AS row_count, min(row_no) AS first_row_no
FROM master_income ANTI JOIN master_area ON provinsi = area_name
GROUP BY provinsi
