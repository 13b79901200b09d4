-- uses: current_areas
WITH levels AS (
    SELECT * FROM master_income QUALIFY row_no = max(row_no) OVER (PARTITION BY provinsi)
), members AS (
    SELECT a.row_no, area_code,
           coalesce(area_name, '--EMPTY VALUE DATA--') AS area_name,
           coalesce(area_type, '--EMPTY VALUE DATA--') AS area_type,
           coalesce(id_region, '--EMPTY VALUE DATA--') AS region_code,
           coalesce(region_group, '--EMPTY VALUE DATA--') AS region_name,
           coalesce(id_pendapatan, '--EMPTY VALUE DATA--') AS income_level_code,
           coalesce(tingkat_pendapatan, '--EMPTY VALUE DATA--') AS income_level_name
    FROM current_areas a LEFT JOIN levels ON provinsi = area_name
), kept AS (
    SELECT * REPLACE (printf('%02d', area_code) AS area_code) FROM dim_area
)
SELECT * FROM kept ANTI JOIN members USING (area_code)
UNION ALL
SELECT id, members.* EXCLUDE (row_no) FROM kept JOIN members USING (area_code)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM kept) + row_number() OVER (ORDER BY row_no),
       * EXCLUDE (row_no)
FROM members ANTI JOIN kept USING (area_code)
