-- uses: finished_rows, raw_cells
SELECT domain_name, offending_key, count(*) AS row_count, min(row_id) AS first_row_id
FROM (
    SELECT 'area' AS domain_name, province AS offending_key, row_id
    FROM finished_rows ANTI JOIN master_area ON province = area_name
    UNION ALL
    SELECT 'indicator', indicator_id, row_id
    FROM finished_rows ANTI JOIN master_indicator ON indicator_id = indicator_code
    UNION ALL
    SELECT 'year', c.year, row_id
    FROM raw_cells c ANTI JOIN master_year m ON c.year = m.year::VARCHAR
)
GROUP BY domain_name, offending_key
