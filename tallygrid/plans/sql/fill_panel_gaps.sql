-- uses: area_cells
WITH neighbours AS (
    SELECT area_code, indicator_code, panel_year,
           max(year::BIGINT) FILTER (year <= panel_year) AS year_before,
           min(year::BIGINT) FILTER (year >= panel_year) AS year_after,
           arg_max(value, year) FILTER (year <= panel_year) AS value_before,
           arg_min(value, year) FILTER (year >= panel_year) AS value_after
    FROM area_cells, (SELECT DISTINCT year AS panel_year FROM area_cells)
    GROUP BY area_code, indicator_code, panel_year
)
SELECT area_code, indicator_code, panel_year AS year,
       if(year_before = year_after, value_before,
          value_before + (value_after - value_before)
              * ((panel_year - year_before) / (year_after - year_before))) AS value,
       year_before <> year_after AS is_filled
FROM neighbours
WHERE year_before IS NOT NULL AND year_after IS NOT NULL
