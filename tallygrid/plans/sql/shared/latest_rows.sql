SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value)
FROM staged_panel
WHERE area_code IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY area_code, indicator_code, year)
