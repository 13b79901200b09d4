-- uses: finished_rows, inbox_rows, area_names, current_indicators
WITH delivered AS (
    SELECT 'sheet' AS origin, row_id AS source_id, 0::BIGINT AS record_no, * FROM finished_rows
    UNION ALL BY NAME
    SELECT 'file' AS origin, file_id AS source_id, false AS numeric_cells, * FROM inbox_rows
), resolved AS (
    SELECT delivered.*, area_code, indicator_code, unit,
           CASE WHEN province IS NULL OR indicator_id IS NULL THEN 'null_key'
                WHEN id_count IS NULL THEN 'unknown_area'
                WHEN id_count > 1 THEN 'ambiguous_area'
                WHEN indicator_code IS NULL THEN 'unknown_indicator' END AS fault
    FROM delivered
    LEFT JOIN area_names USING (province)
    LEFT JOIN current_indicators ON indicator_id = indicator_code
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY area_code, indicator_code, fault
                                 ORDER BY origin, source_id DESC, record_no DESC) AS recency
    FROM resolved
), cells AS (
    SELECT *, unnest(['2018', '2019', '2020', '2021', '2022', '2023']) AS year,
           unnest([y2018, y2019, y2020, y2021, y2022, y2023]) AS raw_cell
    FROM ranked
), judged AS (
    SELECT *,
           CASE WHEN unit IN ('%', 'Average') THEN replace(raw_cell, ',', '.')
                WHEN unit = 'Rupiah' OR (unit = 'Count' AND numeric_cells) THEN raw_cell
                WHEN unit = 'Count' THEN translate(raw_cell, '.,', '') END AS text,
           TRY_CAST(trim(text, ' ') AS DOUBLE) AS number,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN recency > 1 THEN 'superseded'
                WHEN (year IN (SELECT year::VARCHAR FROM master_year)) IS NOT TRUE
                    THEN 'unknown_year'
                WHEN text IS NULL THEN 'bad_unit'
                WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND isfinite(number) THEN 'loaded'
                ELSE 'bad_number' END AS outcome
    FROM cells
    WHERE lower(raw_cell) NOT IN ('', '-', 'nan')
)
SELECT origin, source_id, record_no, year, raw_cell, outcome,
       if(outcome = 'loaded', area_code, NULL) AS area_code,
       if(outcome = 'loaded', indicator_code, NULL) AS indicator_code,
       if(outcome = 'loaded', if(unit = 'Count' AND numeric_cells, trunc(number), number), NULL)
           AS value
FROM judged
