SELECT *
FROM (SELECT DISTINCT printf('%02d', id) AS area_code, area_name
      FROM master_area WHERE id IS NOT NULL),
     (SELECT DISTINCT indicator_code, indicator_name, unit
      FROM master_indicator WHERE indicator_code IS NOT NULL),
     (SELECT DISTINCT year::VARCHAR AS year FROM master_year WHERE year IS NOT NULL)
