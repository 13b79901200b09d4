-- uses: grid_keys, raw_cells
SELECT g.*, row_id, raw_cell
FROM grid_keys g
LEFT JOIN raw_cells c ON area_name = province AND indicator_code = indicator_id AND g.year = c.year
