-- uses: finished_rows
SELECT province, indicator_id, count(*) AS row_count, count(DISTINCT sheet_name) AS sheet_count,
       count(DISTINCT [y2018, y2019, y2020, y2021, y2022, y2023]) AS version_count,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM finished_rows
WHERE province IS NOT NULL AND indicator_id IS NOT NULL
GROUP BY province, indicator_id
HAVING count(*) > 1
