WITH openers AS (
    SELECT member_id, drop_date, address_id, marketing_opt_in
    FROM daily_members
    WINDOW timeline AS (PARTITION BY member_id ORDER BY drop_date)
    QUALIFY row_number() OVER timeline = 1
         OR address_id IS DISTINCT FROM lag(address_id) OVER timeline
         OR marketing_opt_in IS DISTINCT FROM lag(marketing_opt_in) OVER timeline
)
SELECT member_id, drop_date AS valid_from,
       lead(drop_date) OVER (PARTITION BY member_id ORDER BY drop_date) AS valid_to,
       address_id, marketing_opt_in
FROM openers
