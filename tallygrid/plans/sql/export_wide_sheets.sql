-- uses: latest_rows
SELECT printf('%02d', area_code) AS area_code, indicator_code,
       max(value) FILTER (year = 2013) AS y2013, max(value) FILTER (year = 2014) AS y2014,
       max(value) FILTER (year = 2015) AS y2015, max(value) FILTER (year = 2016) AS y2016,
       max(value) FILTER (year = 2017) AS y2017, max(value) FILTER (year = 2018) AS y2018
FROM latest_rows
WHERE year BETWEEN 2013 AND 2018
GROUP BY ALL
