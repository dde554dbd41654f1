SELECT payment_id, row_number() OVER (ORDER BY created_at, payment_id)::INT AS queue_no,
       member_id, amount_nok, created_at,
       (DATE '2025-03-03' - created_at::DATE)::INT AS days_open
FROM current_membership_payments
WHERE status = 'pending' AND method = 'invoice' AND created_at < DATE '2025-03-01'
QUALIFY queue_no <= 2000
