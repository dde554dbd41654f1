WITH counted AS (
    SELECT competition_id, capacity,
           (SELECT count(*) FROM current_participation AS p
            WHERE p.competition_id = c.competition_id AND p.status <> 'cancelled') AS n_active,
           (SELECT count(*) FROM current_competition_waitlist AS w
            WHERE w.competition_id = c.competition_id AND w.status = 'waiting') AS n_waiting
    FROM current_competitions AS c
    WHERE status = 'scheduled' AND start_date BETWEEN DATE '2025-03-03' AND DATE '2025-03-17'
)
SELECT *, capacity - n_active AS free_spots,
       try_cast(sum(free_spots) OVER () AS BIGINT) AS total_free
FROM counted
WHERE capacity > n_active
