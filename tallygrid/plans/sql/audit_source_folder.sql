-- uses: file_headers
SELECT DISTINCT file_id, f.file_name,
       CASE WHEN folder <> 'inbox' THEN 'other_folder'
            WHEN kind <> 'spreadsheet' THEN 'not_spreadsheet'
            WHEN NOT ends_with(f.file_name, 'cleaned') THEN 'not_cleaned'
            WHEN len(missing) > 0 THEN 'missing_columns'
            ELSE 'ok' END AS status,
       nullif(array_to_string(missing, '|'), '') AS missing_columns,
       (len(header) - (8 - len(missing)))::INTEGER AS extra_columns
FROM inbox_files f LEFT JOIN file_headers USING (file_id)
