-- uses: finished_rows
SELECT DISTINCT province, indicator_id, numeric_cells, y2018, y2019, y2020, y2021, y2022, y2023
FROM finished_rows
