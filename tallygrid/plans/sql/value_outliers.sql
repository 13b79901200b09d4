-- uses: area_cells
WITH typical AS (
    SELECT area_code, indicator_code,
           list(value ORDER BY value)[(count(*) + 1) // 2] AS typical_value
    FROM area_cells
    WHERE value > 0
    GROUP BY area_code, indicator_code
    HAVING count(*) >= 3
)
SELECT area_code, indicator_code, year, value, typical_value,
       CASE WHEN value < 0 THEN 'negative'
            WHEN unit = '%' AND value > 100 THEN 'percent_over_100'
            WHEN value > 10 * typical_value THEN 'too_large'
            WHEN 10 * value < typical_value THEN 'too_small' END AS reason
FROM area_cells LEFT JOIN typical USING (area_code, indicator_code)
WHERE reason IS NOT NULL
