-- uses: latest_rows
SELECT * FROM latest_rows WHERE area_code <> 0 AND value IS NOT NULL
