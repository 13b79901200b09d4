-- uses: screened_rows
SELECT row_id, sheet_name, province, indicator_id, reason,
       CASE WHEN reason = 'superseded' THEN last_row_id END AS winning_row_id
FROM screened_rows
WHERE reason IS NOT NULL
