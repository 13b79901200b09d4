-- uses: master_members, clean_observations
WITH mentions AS (
    SELECT unnest(['area', 'indicator', 'year']) AS dimension,
           unnest([area_code, indicator_code, year]) AS member_key, value
    FROM clean_observations
)
SELECT dimension, member_key, row_number() OVER (PARTITION BY dimension ORDER BY row_no) AS id,
       count(value) AS fact_count
FROM master_members LEFT JOIN mentions USING (dimension, member_key)
GROUP BY dimension, member_key, row_no
