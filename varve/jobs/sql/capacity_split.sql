WITH requests AS (
    SELECT competition_id, member_id, min(asked_at) AS requested_at
    FROM (
        SELECT competition_id, member_id, registered_at AS asked_at
        FROM current_participation WHERE status <> 'cancelled'
        UNION ALL
        SELECT competition_id, member_id, added_at
        FROM current_competition_waitlist WHERE status = 'waiting'
    )
    GROUP BY ALL
), queued AS (
    SELECT competition_id, member_id, requested_at,
           row_number() OVER (
               PARTITION BY competition_id ORDER BY requested_at NULLS LAST, member_id
           ) AS queue_no,
           if(queue_no > capacity, 'waiting', 'registered') AS outcome
    FROM requests JOIN current_competitions USING (competition_id)
    WHERE status IS DISTINCT FROM 'cancelled'
)
SELECT *, CASE WHEN outcome = 'waiting'
              THEN row_number() OVER (PARTITION BY competition_id, outcome ORDER BY queue_no)
          END AS waitlist_no
FROM queued
