-- uses: latest_rows, clean_observations
SELECT area_code, indicator_code, year, coalesce(s.value, t.value) AS value,
       CASE WHEN t.row_no IS NULL THEN 'inserted'
            WHEN s.row_id IS NULL THEN 'retained'
            WHEN s.value = t.value THEN 'unchanged'
            ELSE 'changed' END AS outcome
FROM (SELECT * REPLACE (printf('%02d', area_code) AS area_code, year::VARCHAR AS year)
      FROM latest_rows) t
FULL JOIN clean_observations s USING (area_code, indicator_code, year)
