WITH states AS (
    SELECT participation_id, competition_id, drop_date,
           coalesce(nullif(trim(status, ' '), ''), 'unknown') AS to_status
    FROM daily_participation
    QUALIFY to_status IS DISTINCT FROM
        lag(to_status) OVER (PARTITION BY participation_id ORDER BY drop_date)
), moves AS (
    SELECT competition_id, lag(to_status) OVER timeline AS from_status, to_status,
           drop_date - lag(drop_date) OVER timeline AS days
    FROM states
    WINDOW timeline AS (PARTITION BY participation_id ORDER BY drop_date)
)
SELECT competition_id, from_status, to_status, count(*) AS n_transitions, avg(days) AS mean_days,
       max(days)::INT AS max_days
FROM moves
WHERE from_status IS NOT NULL
GROUP BY ALL
