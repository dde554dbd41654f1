WITH upcoming AS (
    SELECT competition_id, start_date, capacity
    FROM current_competitions
    WHERE status = 'scheduled' AND start_date BETWEEN DATE '2025-03-03' AND DATE '2025-03-17'
), cancelled AS (
    SELECT participation_id, competition_id, member_id, club_id
    FROM current_participation JOIN upcoming USING (competition_id)
    WHERE status = 'registered' AND start_date <= DATE '2025-03-10'
    QUALIFY row_number() OVER (ORDER BY md5('2025-03-03:' || participation_id))
        <= count(*) OVER () * 3 // 100
), taken AS (
    SELECT competition_id, count(*) AS n_active
    FROM current_participation ANTI JOIN cancelled USING (participation_id)
    WHERE status <> 'cancelled'
    GROUP BY competition_id
), promoted AS (
    SELECT *, row_number() OVER (
        PARTITION BY competition_id ORDER BY added_at NULLS FIRST, waitlist_id
    ) AS queue_no
    FROM current_competition_waitlist
    JOIN upcoming USING (competition_id)
    LEFT JOIN taken USING (competition_id)
    WHERE status = 'waiting'
    QUALIFY queue_no + coalesce(n_active, 0) <= capacity
)
SELECT participation_id, 'cancelled' AS change_kind, competition_id, member_id, club_id,
       NULL::BIGINT AS waitlist_id
FROM cancelled
UNION ALL
SELECT (SELECT coalesce(max(participation_id), 0) FROM participation)
           + row_number() OVER (ORDER BY competition_id, queue_no),
       'promoted', competition_id, member_id, club_id, waitlist_id
FROM promoted
