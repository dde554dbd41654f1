SELECT xxhash64(payment_id) AS MEPA_Rk,
       xxhash64(member_id) AS MEPA_MEM_Rk,
       xxhash64(membership_id) AS MEPA_MEMB_Rk,
       payment_id AS MEPA_Payment_Id,
       membership_id AS MEPA_Membership_Id,
       member_id AS MEPA_Member_Id,
       amount_nok AS MEPA_AmountNok_Dec,
       nullif(trim(currency, ' '), '') AS MEPA_Currency_Code,
       nullif(trim(method, ' '), '') AS MEPA_Method_Code,
       nullif(trim(status, ' '), '') AS MEPA_Status_Code,
       attempt AS MEPA_Attempt_No,
       created_at AS MEPA_CreatedAt_Ts,
       paid_at AS MEPA_PaidAt_Ts,
       updated_at AS MEPA_UpdatedAt_Ts,
       drop_date AS __START_AT,
       lead(drop_date) OVER (PARTITION BY payment_id ORDER BY drop_date) AS __END_AT
FROM daily_membership_payments
