WITH shared AS (
    SELECT club_id, member_id,
           greatest(a.start_date, m.start_date, DATE '2019-01-01') AS first_day,
           least(a.end_date, m.end_date, DATE '2025-03-03') AS last_day
    FROM current_affiliations AS a JOIN current_memberships AS m USING (member_id)
    WHERE m.start_date IS NOT NULL
), days AS (
    SELECT club_id, member_id,
           first_day + unnest(range(last_day - first_day + 1))::INT AS count_date
    FROM shared
)
SELECT club_id, count_date, count(DISTINCT member_id) AS n_members
FROM days
GROUP BY ALL
