-- uses: file_headers, inbox_rows
SELECT file_id, file_name, if(len(missing) = 0, 'loaded', 'refused') AS status,
       count(record_no) AS record_count,
       count(y2018) + count(y2019) + count(y2020) + count(y2021) + count(y2022) + count(y2023)
           AS filled_count
FROM file_headers LEFT JOIN inbox_rows USING (file_id)
GROUP BY ALL
