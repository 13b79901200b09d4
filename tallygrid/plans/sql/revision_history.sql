-- uses: raw_cells
SELECT row_id, year, province, indicator_id, sheet_name,
       lag(row_id) OVER deliveries AS previous_row_id,
       row_number() OVER deliveries AS delivery_no,
       lag(raw_cell) OVER deliveries AS old_cell,
       raw_cell AS new_cell
FROM raw_cells
WHERE province IS NOT NULL AND indicator_id IS NOT NULL
WINDOW deliveries AS (PARTITION BY province, indicator_id, year ORDER BY row_id)
QUALIFY delivery_no > 1 AND old_cell IS DISTINCT FROM new_cell
