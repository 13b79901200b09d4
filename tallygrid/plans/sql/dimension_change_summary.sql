-- uses: load_dim_year, load_dim_area, load_dim_indicator, overwritten_area_attributes
WITH members AS (
    SELECT 'year' AS dimension, o.id IS NULL AS is_new,
           EXISTS (FROM master_year m WHERE m.year = o.year) AS is_listed,
           n.note IS DISTINCT FROM o.note AS differs
    FROM load_dim_year n LEFT JOIN dim_year o ON n.id = o.id
    UNION ALL
    SELECT 'area', o.id IS NULL, EXISTS (FROM master_area m WHERE m.id = o.area_code),
           n.id IN (SELECT id FROM overwritten_area_attributes)
    FROM load_dim_area n LEFT JOIN dim_area o ON n.id = o.id
    UNION ALL
    SELECT 'indicator', o.id IS NULL,
           EXISTS (FROM master_indicator m WHERE m.indicator_code = o.indicator_code),
           n IS DISTINCT FROM o
    FROM load_dim_indicator n LEFT JOIN dim_indicator o ON n.id = o.id
)
SELECT dimension,
       count(*) FILTER (is_new) AS inserted,
       count(*) FILTER (is_listed AND differs) AS changed,
       count(*) FILTER (is_listed AND NOT differs) AS unchanged,
       count(*) FILTER (NOT is_new AND NOT is_listed) AS retained,
       count(is_new) AS total
FROM (VALUES ('year'), ('area'), ('indicator')) names(dimension)
LEFT JOIN members USING (dimension)
GROUP BY dimension
