-- uses: clean_observations
SELECT area_code, indicator_code, year,
       count(*) OVER (PARTITION BY indicator_code) AS n,
       rank() OVER (PARTITION BY indicator_code ORDER BY value) - 1 AS smaller
FROM clean_observations
WHERE area_code <> '00'
