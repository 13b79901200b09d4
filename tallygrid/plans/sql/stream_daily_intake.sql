-- uses: finished_rows
SELECT make_timestamp(epoch_us(entered_at))::DATE AS entry_day, indicator_id, count(*) AS row_count,
       count(y2018) + count(y2019) + count(y2020) + count(y2021) + count(y2022) + count(y2023)
           AS filled_count,
       count(*) - count(area_name) AS unknown_area_count
FROM finished_rows LEFT JOIN (SELECT DISTINCT area_name FROM master_area) ON province = area_name
WHERE entered_at IS NOT NULL
GROUP BY ALL
