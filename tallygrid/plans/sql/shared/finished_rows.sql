SELECT * FROM source_rows WHERE ends_with(sheet_name, 'cleaned')
