SELECT payment_id, payment.member_id, amount_nok, as_of, payer.address_id, municipality_name,
       county_name
FROM (
    SELECT *, greatest(paid_at::DATE, DATE '2024-12-31') AS as_of
    FROM current_membership_payments
    WHERE paid_at IS NOT NULL
) AS payment
ASOF LEFT JOIN daily_members AS payer
    ON payer.member_id = payment.member_id AND payer.drop_date <= as_of
ASOF LEFT JOIN daily_addresses AS home
    ON home.address_id = payer.address_id AND home.drop_date <= as_of
