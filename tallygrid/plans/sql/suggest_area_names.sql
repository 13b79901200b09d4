-- uses: finished_rows
-- Texts are at most one edit apart if their common start and end leave at most one character.
WITH folded AS (
    SELECT name, trim(regexp_replace(lower(nfc_normalize(name)), ' +', ' ', 'g'), ' ') AS text
    FROM (SELECT province AS name FROM finished_rows UNION SELECT area_name FROM master_area)
), unknown_names AS (
    SELECT province, count(*) AS row_count
    FROM finished_rows ANTI JOIN master_area ON province = area_name
    WHERE province IS NOT NULL
    GROUP BY province
), compared AS (
    SELECT province, m.name, u.text AS a, m.text AS b, greatest(len(u.text), len(m.text)) AS longer
    FROM unknown_names
    JOIN folded u ON u.name = province
    JOIN folded m ON abs(len(u.text) - len(m.text)) <= 1
    WHERE m.name IN (SELECT area_name FROM master_area)
      AND (longer < 6 OR left(a, 2) = left(b, 2) OR right(a, 2) = right(b, 2))
), candidates AS (
    SELECT DISTINCT province, name, (a <> b)::INTEGER AS edits
    FROM (SELECT *, unnest(range(greatest(longer, 1))) AS head FROM compared)
    WHERE a = b
       OR (left(a, head) = left(b, head)
           AND right(a, longer - 1 - head) = right(b, longer - 1 - head))
)
SELECT province, row_count, count(name) AS candidate_count,
       first(name ORDER BY edits, name) AS suggested_name, min(edits) AS edit_count
FROM unknown_names LEFT JOIN candidates USING (province)
GROUP BY province, row_count
