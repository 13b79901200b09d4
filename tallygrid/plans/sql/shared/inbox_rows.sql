-- uses: file_fields, file_headers
SELECT file_id, record_no,
       fields[list_position(header, 'Province')] AS province,
       fields[list_position(header, 'Indicator ID')] AS indicator_id,
       fields[list_position(header, '2018')] AS y2018,
       fields[list_position(header, '2019')] AS y2019,
       fields[list_position(header, '2020')] AS y2020,
       fields[list_position(header, '2021')] AS y2021,
       fields[list_position(header, '2022')] AS y2022,
       fields[list_position(header, '2023')] AS y2023
FROM (SELECT file_id, record_no, list(field ORDER BY field_no) AS fields
      FROM file_fields
      GROUP BY file_id, record_no)
JOIN file_headers USING (file_id)
WHERE record_no > 0 AND len(missing) = 0
