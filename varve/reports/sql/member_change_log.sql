WITH cells AS (
    SELECT member_id, drop_date,
           unnest(['last_name', 'address_id', 'email', 'phone', 'marketing_opt_in']) AS column_name,
           unnest([nullif(trim(last_name, ' '), ''), address_id::VARCHAR,
                   nullif(trim(email, ' '), ''), nullif(trim(phone, ' '), ''),
                   marketing_opt_in::VARCHAR]) AS new_value
    FROM daily_members
)
SELECT member_id, drop_date AS changed_on, column_name,
       lag(new_value) OVER timeline AS old_value, new_value,
       lag(drop_date) OVER timeline AS previous_on
FROM cells
WINDOW timeline AS (PARTITION BY member_id, column_name ORDER BY drop_date)
QUALIFY previous_on IS NOT NULL AND old_value IS DISTINCT FROM new_value
