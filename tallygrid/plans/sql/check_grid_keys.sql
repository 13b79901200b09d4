SELECT 'name_with_several_ids' AS problem, area_name AS member_key,
       count(DISTINCT id) AS occurrences
FROM master_area
WHERE area_name IS NOT NULL
GROUP BY area_name
HAVING occurrences > 1
UNION ALL
SELECT 'code_with_several_units', indicator_code, count(DISTINCT [unit]) AS occurrences
FROM master_indicator
WHERE indicator_code IS NOT NULL
GROUP BY indicator_code
HAVING occurrences > 1
UNION ALL
SELECT 'null_key', master, count(*)
FROM (
    SELECT 'master_area' AS master FROM master_area WHERE id IS NULL OR area_name IS NULL
    UNION ALL SELECT 'master_indicator' FROM master_indicator WHERE indicator_code IS NULL
    UNION ALL SELECT 'master_year' FROM master_year WHERE year IS NULL
)
GROUP BY master
