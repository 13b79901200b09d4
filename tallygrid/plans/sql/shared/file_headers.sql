-- uses: finished_files, file_fields
SELECT file_id, file_name, header,
       [name
        FOR name IN ['Province', 'Indicator ID', '2018', '2019', '2020', '2021', '2022', '2023']
        IF NOT list_contains(header, name)] AS missing
FROM (
    SELECT file_id, file_name,
           coalesce((SELECT list(coalesce(field, '') ORDER BY field_no)
                     FROM file_fields
                     WHERE file_id = f.file_id AND record_no = 0), []) AS header
    FROM finished_files f
)
