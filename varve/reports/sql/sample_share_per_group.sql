SELECT participation_id, competition_id,
       count(*) OVER (PARTITION BY competition_id) AS n_starters,
       greatest(1, 85 * n_starters // 100) AS n_kept
FROM current_participation
WHERE status IN ('checked_in', 'registered')
QUALIFY row_number() OVER (
    PARTITION BY competition_id ORDER BY md5('42:' || participation_id), participation_id
) <= n_kept
