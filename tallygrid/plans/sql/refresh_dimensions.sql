-- uses: load_dim_year, load_dim_area, load_dim_indicator
SELECT 'year' AS dimension, id, 'note' AS attribute_name, note AS attribute_text FROM load_dim_year
UNION ALL
SELECT 'area', id, name, text
FROM load_dim_area UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (id, area_code))))
UNION ALL
SELECT 'indicator', id, name, text
FROM load_dim_indicator
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (id, indicator_code))))
