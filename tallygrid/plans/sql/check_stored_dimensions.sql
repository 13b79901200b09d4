-- uses: stored_members
SELECT dimension, member_key, count(*) AS row_count, min(id) AS lowest_id, max(id) AS highest_id
FROM stored_members
GROUP BY dimension, member_key
HAVING count(*) > 1 OR member_key IS NULL
