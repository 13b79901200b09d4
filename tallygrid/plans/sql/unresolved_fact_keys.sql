SELECT *
FROM (
    SELECT row_no, area_code, indicator_code, year,
           NOT EXISTS (FROM dim_area WHERE area_code = p.area_code) AS area_missing,
           NOT EXISTS (FROM dim_indicator WHERE indicator_code = p.indicator_code)
               AS indicator_missing,
           NOT EXISTS (FROM dim_year WHERE year = p.year) AS year_missing,
           coalesce(isfinite(value), false) AS has_value
    FROM staged_panel p
)
WHERE area_missing OR indicator_missing OR year_missing
