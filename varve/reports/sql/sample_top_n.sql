SELECT participation_id, competition_id, member_id,
       row_number() OVER (ORDER BY md5('42:' || participation_id), participation_id)::INT AS pick_no
FROM current_participation
WHERE status = 'registered'
QUALIFY pick_no <= 50000
