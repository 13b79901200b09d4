-- uses: area_cells
SELECT area_code, indicator_code, year,
       100 * (rank() OVER (PARTITION BY indicator_code ORDER BY value) - 1)
           / (count(*) OVER (PARTITION BY indicator_code) - 1) AS q_position
FROM area_cells
QUALIFY count(*) OVER (PARTITION BY indicator_code) > 1
