-- uses: current_years
SELECT id, d.year::VARCHAR AS year,
       if(row_no IS NULL, note, coalesce(notes, '--EMPTY VALUE DATA--')) AS note,
       NULL::VARCHAR AS survey_wave
FROM dim_year d LEFT JOIN current_years USING (year)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM dim_year) + row_number() OVER (ORDER BY row_no),
       year::VARCHAR,
       coalesce(notes, '--EMPTY VALUE DATA--'),
       coalesce(survey_wave, '--EMPTY VALUE DATA--')
FROM current_years ANTI JOIN dim_year USING (year)
