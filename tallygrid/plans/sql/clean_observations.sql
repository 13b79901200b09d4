-- uses: screened_rows, convert_values
SELECT area_code, indicator_id AS indicator_code, year, value, row_id
FROM screened_rows JOIN convert_values USING (row_id)
WHERE reason IS NULL AND status = 'ok' AND year IN (SELECT year::VARCHAR FROM master_year)
