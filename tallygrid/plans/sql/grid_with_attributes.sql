SELECT *
FROM (SELECT printf('%02d', id) AS area_code, area_name, area_type, region_group, id_region
      FROM master_area
      WHERE id IS NOT NULL
      QUALIFY row_no = min(row_no) OVER (PARTITION BY id, area_name)),
     (SELECT indicator_code, indicator_name, category_id, category, sub_category_id, sub_category,
             area_id AS indicator_area_id, area_type AS indicator_area_name, unit,
             threshold_grade_a, threshold_grade_b, threshold_grade_c
      FROM master_indicator
      WHERE indicator_code IS NOT NULL
      QUALIFY row_no = min(row_no) OVER (PARTITION BY indicator_code, unit)),
     (SELECT m.year::VARCHAR AS year, notes, survey_wave
      FROM master_year m
      WHERE m.year IS NOT NULL
      QUALIFY row_no = min(row_no) OVER (PARTITION BY m.year))
