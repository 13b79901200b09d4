-- uses: current_areas, current_indicators, current_years, clean_observations
SELECT grid.*, value
FROM (SELECT area_code, area_name, indicator_code, indicator_name, unit, year::VARCHAR AS year
      FROM current_areas, current_indicators, current_years) grid
LEFT JOIN clean_observations USING (area_code, indicator_code, year)
