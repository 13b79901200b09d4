-- uses: convert_values
WITH rewritten AS (
    SELECT c.*, unit = 'Rupiah' AND numeric_cells AS is_truncated,
           CASE WHEN unit = 'Index' THEN replace(raw_cell, ',', '.')
                WHEN numeric_cells THEN raw_cell
                ELSE translate(raw_cell, '.,', '') END AS text
    FROM convert_values c JOIN source_rows USING (row_id)
    WHERE unit IN ('Rupiah', 'Index') AND status <> 'missing'
), reread AS (
    SELECT *, TRY_CAST(trim(text, ' ') AS DOUBLE) AS number,
           CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND isfinite(number)
                THEN if(is_truncated, trunc(number), number) END AS new_value
    FROM rewritten
)
SELECT row_id, year, unit, raw_cell, status AS old_status, value AS old_value,
       if(new_value IS NULL, 'bad_number', 'ok') AS new_status, new_value
FROM reread
WHERE old_status <> new_status OR old_value IS DISTINCT FROM new_value
