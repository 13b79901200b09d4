SELECT DISTINCT file_id, file_name, regexp_replace(content, '^\x{FEFF}', '') AS content
FROM inbox_files
WHERE folder = 'inbox' AND kind = 'spreadsheet' AND ends_with(file_name, 'cleaned')
