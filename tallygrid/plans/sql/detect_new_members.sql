-- uses: master_members, stored_members
SELECT dimension, member_key, row_no AS last_row_no,
       (SELECT coalesce(max(id), 0) FROM stored_members WHERE dimension = m.dimension)
           + row_number() OVER (PARTITION BY dimension ORDER BY row_no) AS new_id
FROM master_members m ANTI JOIN stored_members USING (dimension, member_key)
