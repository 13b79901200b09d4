-- uses: resume_interrupted_load
SELECT dim_year_id, dim_indicator_id, dim_area_id, value, grade_index FROM resume_interrupted_load
