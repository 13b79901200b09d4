-- uses: finished_rows
SELECT *,
       unnest(['2018', '2019', '2020', '2021', '2022', '2023']) AS year,
       unnest([y2018, y2019, y2020, y2021, y2022, y2023]) AS raw_cell
FROM finished_rows
