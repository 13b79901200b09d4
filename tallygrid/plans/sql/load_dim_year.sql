-- uses: widen_dim_year
SELECT id, year, note FROM widen_dim_year
