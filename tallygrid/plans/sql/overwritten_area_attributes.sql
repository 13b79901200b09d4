-- uses: load_dim_area
SELECT *
FROM (
    SELECT id,
           unnest(['area_name', 'area_type', 'region_code', 'region_name',
                   'income_level_code', 'income_level_name']) AS attribute_name,
           o.area_code,
           unnest([o.area_name, o.area_type, o.region_code, o.region_name,
                   o.income_level_code, o.income_level_name]) AS old_text,
           unnest([n.area_name, n.area_type, n.region_code, n.region_name,
                   n.income_level_code, n.income_level_name]) AS new_text
    FROM dim_area o JOIN load_dim_area n USING (id)
)
WHERE old_text IS DISTINCT FROM new_text
