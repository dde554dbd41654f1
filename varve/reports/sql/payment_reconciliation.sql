SELECT membership_id, m.member_id, price_nok, count(payment_id) AS n_attempts,
       coalesce(sum(amount_nok) FILTER (p.status = 'paid'), 0)::BIGINT AS paid_nok,
       coalesce(sum(amount_nok) FILTER (p.status = 'pending'), 0)::BIGINT AS pending_nok,
       coalesce(sum(amount_nok) FILTER (p.status = 'refunded'), 0)::BIGINT AS refunded_nok,
       price_nok - paid_nok AS balance_nok,
       CASE WHEN price_nok IS NULL THEN 'no_price' WHEN balance_nok = 0 THEN 'settled'
            WHEN balance_nok < 0 THEN 'overpaid' WHEN pending_nok > 0 THEN 'pending'
            WHEN paid_nok > 0 THEN 'part_paid' ELSE 'unpaid' END AS verdict
FROM current_memberships AS m LEFT JOIN current_membership_payments AS p USING (membership_id)
GROUP BY membership_id, m.member_id, price_nok
