WITH payments AS (
    SELECT *, ('0x' || left(md5('2025-03-03:' || payment_id), 8))::BIGINT / 4294967296 AS draw,
           row_number() OVER (
               PARTITION BY membership_id ORDER BY attempt DESC NULLS LAST, payment_id DESC
           ) = 1 AS is_last
    FROM current_membership_payments
), opened AS (
    SELECT 'due' AS change_kind, membership_id, member_id, price_nok AS amount_nok,
           NULL AS method, 1 AS attempt
    FROM current_memberships ANTI JOIN payments USING (membership_id)
    WHERE start_date = DATE '2025-03-03' AND price_nok > 0
    UNION ALL
    SELECT 'retry', membership_id, member_id, amount_nok, method, attempt + 1
    FROM payments
    WHERE is_last AND membership_id IS NOT NULL AND status = 'failed' AND attempt < 3
      AND created_at >= DATE '2025-02-17' AND draw < 0.25
)
SELECT 'settled' AS change_kind, payment_id, membership_id, member_id, amount_nok, method,
       'paid' AS status, attempt
FROM payments
WHERE status = 'pending' AND method = 'invoice' AND created_at < DATE '2025-03-01' AND draw < 0.35
UNION ALL
SELECT change_kind, try_cast(membership_id::HUGEINT * 10 + attempt AS BIGINT) AS payment_id,
       membership_id, member_id, amount_nok, method, 'pending', attempt
FROM opened
WHERE payment_id IS NOT NULL
