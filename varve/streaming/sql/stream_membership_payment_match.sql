SELECT m.membership_id, m.created_at,
       count(DISTINCT p.payment_id) AS n_payments,
       min(p.paid_at) AS first_paid_at
FROM first_memberships AS m
LEFT JOIN membership_payments AS p
    ON p.membership_id = m.membership_id AND p.payment_id IS NOT NULL AND p.status = 'paid'
   AND p.paid_at BETWEEN m.created_at AND m.created_at + INTERVAL 720 HOURS
WHERE m.price_nok > 0 AND m.created_at IS NOT NULL
GROUP BY ALL
