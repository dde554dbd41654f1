WITH landed (table_name, id, drop_date, drop_row, landed_at) AS (
    SELECT 'members', member_id, drop_date, drop_row, landed_at
    FROM members
    UNION ALL
    SELECT 'memberships', membership_id, drop_date, drop_row, landed_at
    FROM memberships
    UNION ALL
    SELECT 'membership_payments', payment_id, drop_date, drop_row, landed_at
    FROM membership_payments
    UNION ALL
    SELECT 'participation', participation_id, drop_date, drop_row, landed_at
    FROM participation
    UNION ALL
    SELECT 'results', result_id, drop_date, drop_row, landed_at
    FROM results
)
SELECT table_name, drop_date,
       count(*) AS n_rows,
       count(*) - count(id) AS null_id_rows,
       count(DISTINCT id) AS n_ids,
       count(id) - count(DISTINCT (id, drop_row)) FILTER (id IS NOT NULL) AS repeated_rows,
       count(DISTINCT (id, drop_row)) FILTER (id IS NOT NULL) - n_ids AS superseded_rows,
       count(*) FILTER (landed_at::DATE > drop_date) AS late_rows,
       max(landed_at::DATE - drop_date)::INT AS max_delay_days
FROM landed
GROUP BY table_name, drop_date
