SELECT payment_id, membership_id, amount_nok, status, paid_at, updated_at, drop_date,
       count(*) OVER (PARTITION BY payment_id) AS n_rows,
       rank() OVER (PARTITION BY payment_id ORDER BY drop_date DESC, drop_row DESC) > 1 AS overtaken
FROM membership_payments
WHERE payment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY payment_id ORDER BY updated_at DESC NULLS LAST, drop_date DESC, drop_row DESC
) = 1
