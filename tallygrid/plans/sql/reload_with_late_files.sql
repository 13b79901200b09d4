-- uses: inbox_rows, area_names, current_indicators, clean_observations
WITH winners AS (
    SELECT *
    FROM inbox_rows
    JOIN area_names USING (province)
    JOIN current_indicators ON indicator_id = indicator_code
    WHERE id_count = 1
    QUALIFY row_number() OVER (PARTITION BY area_code, indicator_code
                               ORDER BY file_id DESC, record_no DESC) = 1
), late_cells AS (
    SELECT area_code, indicator_code, unit,
           unnest(['2018', '2019', '2020', '2021', '2022', '2023']) AS year,
           unnest([y2018, y2019, y2020, y2021, y2022, y2023]) AS raw_cell
    FROM winners
), late_values AS (
    SELECT *,
           CASE WHEN unit IN ('%', 'Average') THEN replace(raw_cell, ',', '.')
                WHEN unit = 'Count' THEN translate(raw_cell, '.,', '')
                WHEN unit = 'Rupiah' THEN raw_cell END AS text,
           TRY_CAST(trim(text, ' ') AS DOUBLE) AS number,
           CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND isfinite(number) THEN number END AS new_value
    FROM late_cells
    WHERE year IN (SELECT year::VARCHAR FROM master_year)
)
SELECT area_code, indicator_code, year, value AS old_value, new_value,
       CASE WHEN value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind
FROM late_values LEFT JOIN clean_observations USING (area_code, indicator_code, year)
WHERE value IS DISTINCT FROM new_value
