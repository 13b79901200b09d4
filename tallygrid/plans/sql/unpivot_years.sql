-- uses: raw_cells
SELECT row_id, year, province AS area_name, indicator_id AS indicator_code, raw_cell,
       row_number() OVER (ORDER BY province NULLS LAST, indicator_id NULLS LAST, year, row_id)
           AS sort_position
FROM raw_cells
