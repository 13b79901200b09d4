-- uses: area_cells
SELECT indicator_code, year, list_side,
       row_number() OVER (
           PARTITION BY indicator_code, year, list_side
           ORDER BY if(list_side = 'top', -value, value), area_code
       )::INTEGER AS place,
       area_code, area_name, value
FROM (SELECT *, unnest(['top', 'bottom']) AS list_side FROM area_cells)
QUALIFY place <= 10
