WITH asked AS (
    SELECT *, unnest([DATE '2024-12-31', DATE '2025-01-31', DATE '2025-02-28']) AS as_of
    FROM daily_memberships
)
SELECT as_of, membership_id, member_id, membership_type, status, end_date, price_nok,
       drop_date AS valid_from,
       min(drop_date) FILTER (drop_date > as_of) OVER record AS valid_to
FROM asked
WINDOW record AS (PARTITION BY as_of, membership_id)
QUALIFY drop_date = max(drop_date) FILTER (drop_date <= as_of) OVER record
