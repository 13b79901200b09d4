SELECT area_name AS province, count(DISTINCT id) AS id_count, printf('%02d', min(id)) AS area_code
FROM master_area
WHERE id IS NOT NULL
GROUP BY area_name
