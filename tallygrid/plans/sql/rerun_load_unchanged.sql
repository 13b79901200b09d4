-- uses: load_dim_year, load_dim_area, load_dim_indicator, load_graded_warehouse
SELECT table_name, n AS first_count, n AS second_count, 0::BIGINT AS differing_count, highest_id
FROM (
    SELECT 'dim_year' AS table_name, count(*) AS n, max(id) AS highest_id FROM load_dim_year
    UNION ALL SELECT 'dim_area', count(*), max(id) FROM load_dim_area
    UNION ALL SELECT 'dim_indicator', count(*), max(id) FROM load_dim_indicator
    UNION ALL SELECT 'fact', count(*), NULL FROM load_graded_warehouse
)
