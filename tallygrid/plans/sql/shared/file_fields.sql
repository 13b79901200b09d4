-- uses: finished_files
-- Read character by character: a comma or a line feed ends a field after an even number of quotes.
WITH characters AS (
    SELECT file_id, unnest(letters) AS letter, generate_subscripts(letters, 1) AS place
    FROM (SELECT file_id, regexp_extract_all(content || chr(10), '(?s).') AS letters
          FROM finished_files)
), marked AS (
    SELECT *, count_if(letter = '"') OVER file % 2 = 0 AS is_outside, lead(letter) OVER file AS next
    FROM characters
    WINDOW file AS (PARTITION BY file_id ORDER BY place)
), counted AS (
    SELECT *, is_outside AND letter IN (',', chr(10)) AS is_end,
           coalesce(count_if(is_outside AND letter = chr(10)) OVER earlier, 0) AS line_no,
           coalesce(count_if(is_outside AND letter IN (',', chr(10))) OVER earlier, 0) AS field_id
    FROM marked
    WHERE NOT (is_outside AND letter = chr(13) AND next = chr(10))
    WINDOW earlier AS (PARTITION BY file_id ORDER BY place
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), fields AS (
    SELECT file_id, line_no, field_id, string_agg(if(is_end, '', letter), '' ORDER BY place) AS raw
    FROM counted
    GROUP BY file_id, line_no, field_id
    QUALIFY raw <> '' OR count(*) OVER (PARTITION BY file_id, line_no) > 1
)
SELECT file_id,
       dense_rank() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no,
       row_number() OVER (PARTITION BY file_id, line_no ORDER BY field_id) AS field_no,
       nullif(if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw), '') AS field
FROM fields
