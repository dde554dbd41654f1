WITH earliest AS (
    SELECT participation_id, drop_date AS run_date, coalesce(source, 'unknown') AS owner
    FROM participation
    QUALIFY row_number() OVER (PARTITION BY participation_id ORDER BY drop_date, drop_row) = 1
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY run_date, owner, participation_id) + (
        SELECT coalesce(max(participation_id), 0) FROM earliest WHERE run_date <= DATE '2024-12-31'
    ) AS new_id
    FROM earliest
    WHERE run_date > DATE '2024-12-31'
)
SELECT participation_id, run_date, owner,
       min(new_id) OVER allocation - 1 AS start_id,
       max(new_id) OVER allocation AS end_id,
       new_id
FROM numbered
WINDOW allocation AS (PARTITION BY run_date, owner)
