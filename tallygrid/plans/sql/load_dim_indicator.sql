-- uses: current_indicators
WITH members AS (
    SELECT row_no, indicator_code,
           coalesce(COLUMNS(['indicator_name', 'category_id', 'category', 'sub_category_id',
                             'sub_category', 'area_id', 'area_type', 'unit']),
                    '--EMPTY VALUE DATA--')
    FROM current_indicators
)
SELECT * FROM dim_indicator ANTI JOIN members USING (indicator_code)
UNION ALL
SELECT id, members.* EXCLUDE (row_no) FROM dim_indicator JOIN members USING (indicator_code)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM dim_indicator) + row_number() OVER (ORDER BY row_no),
       * EXCLUDE (row_no)
FROM members ANTI JOIN dim_indicator USING (indicator_code)
