SELECT a.row_no AS area_row_no, i.row_no AS income_row_no, printf('%02d', id) AS area_code,
       area_name, id_pendapatan AS income_level_code, tingkat_pendapatan AS income_level_name
FROM master_area a LEFT JOIN master_income i ON provinsi = area_name
