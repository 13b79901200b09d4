-- uses: raw_cells, current_indicators
WITH rewritten AS (
    SELECT row_id, year, unit, raw_cell, unit = 'Count' AND numeric_cells AS is_truncated,
           CASE WHEN unit IN ('%', 'Average') THEN replace(raw_cell, ',', '.')
                WHEN unit = 'Rupiah' OR (unit = 'Count' AND numeric_cells) THEN raw_cell
                WHEN unit = 'Count' THEN translate(raw_cell, '.,', '') END AS text
    FROM raw_cells JOIN current_indicators ON indicator_id = indicator_code
), judged AS (
    SELECT *, TRY_CAST(trim(text, ' ') AS DOUBLE) AS number,
           CASE WHEN coalesce(lower(raw_cell), '') IN ('', '-', 'nan') THEN 'missing'
                WHEN text IS NULL THEN 'bad_unit'
                WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND isfinite(number) THEN 'ok'
                ELSE 'bad_number' END AS status
    FROM rewritten
)
SELECT row_id, year, unit, raw_cell, status,
       CASE WHEN status = 'ok' THEN if(is_truncated, trunc(number), number) END AS value
FROM judged
