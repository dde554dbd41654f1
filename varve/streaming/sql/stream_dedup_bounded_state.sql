SELECT payment_id, drop_date, 'late' AS route, landed_at
FROM membership_payments
WHERE payment_id IS NOT NULL AND landed_at::DATE - drop_date > 7
UNION ALL
SELECT payment_id, drop_date, 'kept', min(landed_at)
FROM membership_payments
WHERE payment_id IS NOT NULL AND landed_at::DATE - drop_date <= 7
GROUP BY payment_id, drop_date
