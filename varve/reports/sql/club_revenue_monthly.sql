WITH credited AS (
    SELECT club_id, date_trunc('month', paid_at)::DATE AS month_start, amount_nok
    FROM current_membership_payments AS p
    LEFT JOIN current_affiliations AS a
        ON a.member_id = p.member_id
       AND paid_at::DATE BETWEEN start_date AND coalesce(end_date, DATE 'infinity')
    WHERE status = 'paid' AND paid_at IS NOT NULL AND amount_nok IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY payment_id ORDER BY start_date DESC, affiliation_id DESC
    ) = 1
)
SELECT club_id, month_start, count(*) AS n_payments, sum(amount_nok)::BIGINT AS revenue_nok,
       sum(sum(amount_nok)) OVER (PARTITION BY club_id ORDER BY month_start)::BIGINT AS running_nok
FROM credited
GROUP BY club_id, month_start
