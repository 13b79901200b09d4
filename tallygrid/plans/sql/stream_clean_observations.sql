-- uses: clean_observations
SELECT * FROM clean_observations
