-- uses: graded_rows, area_cells
SELECT * FROM graded_rows WHERE row_no IN (SELECT row_no FROM area_cells)
