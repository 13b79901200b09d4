WITH keyed AS (
    SELECT row_no,
           (SELECT min(id) FROM dim_year WHERE year = p.year) AS dim_year_id,
           (SELECT min(id) FROM dim_indicator WHERE indicator_code = p.indicator_code)
               AS dim_indicator_id,
           (SELECT min(id) FROM dim_area WHERE area_code = p.area_code) AS dim_area_id,
           CASE WHEN isfinite(p.value) THEN p.value END AS value
    FROM staged_panel p
)
SELECT row_no,
       row_number() OVER (ORDER BY value NULLS LAST, dim_indicator_id, row_no) AS sort_position,
       * EXCLUDE (row_no)
FROM keyed
WHERE dim_year_id IS NOT NULL AND dim_indicator_id IS NOT NULL AND dim_area_id IS NOT NULL
