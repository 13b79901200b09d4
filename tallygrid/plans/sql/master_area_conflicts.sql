SELECT ends.*, f.area_name AS first_name, l.area_name AS last_name,
       concat_ws('|',
                 if(f.area_name IS DISTINCT FROM l.area_name, 'area_name', NULL),
                 if(f.area_type IS DISTINCT FROM l.area_type, 'area_type', NULL),
                 if(f.region_group IS DISTINCT FROM l.region_group, 'region_group', NULL),
                 if(f.id_region IS DISTINCT FROM l.id_region, 'id_region', NULL))
           AS differing_columns
FROM (SELECT id, count(*) AS row_count, min(row_no) AS first_row_no, max(row_no) AS last_row_no
      FROM master_area
      WHERE id IS NOT NULL
      GROUP BY id) ends
JOIN master_area f ON f.row_no = first_row_no
JOIN master_area l ON l.row_no = last_row_no
WHERE differing_columns <> ''
