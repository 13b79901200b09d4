-- uses: screened_rows, raw_cells, convert_values
SELECT s.sheet_name,
       count(DISTINCT row_id) FILTER (reason IS NULL) AS accepted_rows,
       count(DISTINCT row_id) FILTER (reason = 'superseded') AS superseded_rows,
       count(DISTINCT row_id) FILTER (fault IS NOT NULL) AS misfiled_rows,
       count(*) FILTER (lower(c.raw_cell) NOT IN ('', '-', 'nan')
                        AND reason IS DISTINCT FROM 'superseded') AS filled_cells,
       count(value) FILTER (reason IS NULL
                            AND year IN (SELECT year::VARCHAR FROM master_year)) AS usable_cells,
       1 - usable_cells / nullif(filled_cells, 0) AS lost_share
FROM screened_rows s
JOIN raw_cells c USING (row_id)
LEFT JOIN convert_values USING (row_id, year)
GROUP BY s.sheet_name
