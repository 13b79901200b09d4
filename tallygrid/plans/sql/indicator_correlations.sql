-- uses: positioned_cells
SELECT a.indicator_code AS indicator_a, b.indicator_code AS indicator_b, count(*) AS pair_count,
       CASE WHEN count(DISTINCT a.q_position) > 1 AND count(DISTINCT b.q_position) > 1
            THEN corr(a.q_position, b.q_position) END AS correlation
FROM positioned_cells a JOIN positioned_cells b USING (area_code, year)
WHERE a.indicator_code < b.indicator_code
GROUP BY a.indicator_code, b.indicator_code
HAVING count(*) >= 3
