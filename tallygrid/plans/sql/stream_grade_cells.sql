-- uses: graded_rows
SELECT * FROM graded_rows
