-- uses: check_domains, check_income_provinces, check_grid_keys, check_repeated_observations
-- uses: check_stored_dimensions, convert_values
SELECT *, violations = 0 AS passed, max(violations) OVER () = 0 AS published
FROM (
    SELECT 'domains' AS check_name, count(*) AS violations FROM check_domains
    UNION ALL SELECT 'income_provinces', count(*) FROM check_income_provinces
    UNION ALL SELECT 'grid_keys', count(*) FROM check_grid_keys
    UNION ALL SELECT 'repeated_observations', count(*) FROM check_repeated_observations
    UNION ALL SELECT 'stored_dimensions', count(*) FROM check_stored_dimensions
    UNION ALL SELECT 'values', count(*) FROM convert_values WHERE starts_with(status, 'bad_')
)
