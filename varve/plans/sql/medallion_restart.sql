WITH landed AS (
    SELECT 'members' AS table_name, member_id AS id, drop_date, landed_at FROM members
    UNION ALL
    SELECT 'participation', participation_id, drop_date, landed_at FROM participation
), arrivals AS (
    SELECT *, CASE WHEN landed_at < DATE '2025-02-01' THEN 1
                   WHEN landed_at < DATE '2025-02-15' THEN 2 ELSE 3 END AS first_run
    FROM landed
), runs AS (
    SELECT table_name, unnest([1, 2, 3, 4]) AS run_no
    FROM (VALUES ('members'), ('participation')) AS tables (table_name)
), records AS (
    SELECT runs.table_name, run_no, id,
           count(*) FILTER (first_run = run_no) AS new_rows,
           count(DISTINCT drop_date) AS versions,
           max(drop_date) - min(drop_date) AS closed_days
    FROM runs LEFT JOIN arrivals ON arrivals.table_name = runs.table_name AND first_run <= run_no
    GROUP BY runs.table_name, run_no, id
)
SELECT table_name, run_no,
       sum(new_rows)::BIGINT AS new_rows,
       sum(versions)::BIGINT AS silver_rows,
       count(id) AS gold_rows,
       coalesce(sum(closed_days), 0)::BIGINT AS closed_days
FROM records
GROUP BY table_name, run_no
