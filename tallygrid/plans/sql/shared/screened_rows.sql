-- uses: finished_rows, area_names, current_indicators
WITH resolved AS (
    SELECT row_id, sheet_name, province, indicator_id, area_code,
           CASE WHEN province IS NULL OR indicator_id IS NULL THEN 'null_key'
                WHEN id_count IS NULL THEN 'unknown_area'
                WHEN id_count > 1 THEN 'ambiguous_area'
                WHEN indicator_code IS NULL THEN 'unknown_indicator' END AS fault
    FROM finished_rows
    LEFT JOIN area_names USING (province)
    LEFT JOIN current_indicators ON indicator_id = indicator_code
)
SELECT *, max(row_id) OVER (PARTITION BY area_code, indicator_id, fault) AS last_row_id,
       coalesce(fault, CASE WHEN row_id < last_row_id THEN 'superseded' END) AS reason
FROM resolved
