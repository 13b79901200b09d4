-- uses: finished_rows
SELECT sheet_name, count(*) AS row_count,
       count(DISTINCT [province]) AS province_count,
       count(DISTINCT [indicator_id]) AS indicator_count,
       count(y2018) AS filled_2018, count(y2019) AS filled_2019, count(y2020) AS filled_2020,
       count(y2021) AS filled_2021, count(y2022) AS filled_2022, count(y2023) AS filled_2023
FROM finished_rows
GROUP BY ROLLUP (sheet_name)
