WITH batches AS (
    SELECT 'memberships' AS table_name, drop_date, count(*) AS batch_rows,
           count(*) - count(membership_id) AS violations
    FROM memberships GROUP BY drop_date
    UNION ALL
    SELECT 'membership_payments', drop_date, count(*), count(*) - count(payment_id)
    FROM membership_payments GROUP BY drop_date
)
SELECT *,
       if(violations = 0, 'committed', 'aborted') AS outcome,
       if(violations = 0, batch_rows, 0) AS stored_rows,
       (sum(stored_rows) OVER (PARTITION BY table_name ORDER BY drop_date))::BIGINT AS total_rows
FROM batches
