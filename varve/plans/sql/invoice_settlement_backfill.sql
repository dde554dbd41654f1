WITH tries AS (
    SELECT payment_id, created_at, DATE '2025-03-03' + unnest(range(21))::INT AS day
    FROM current_membership_payments
    WHERE status = 'pending' AND method = 'invoice'
), checked AS (
    SELECT payment_id, day, created_at < day - 2 AS eligible,
           min(day) FILTER (
               eligible
               AND ('0x' || left(md5(day || ':' || payment_id), 8))::BIGINT / 4294967296 < 0.35
           ) OVER (PARTITION BY payment_id) AS settled_on
    FROM tries
)
SELECT payment_id, if(settled_on IS NULL, 'pending', 'paid') AS status, settled_on,
       count(*) FILTER (eligible AND day <= coalesce(settled_on, day))::INT AS n_tries
FROM checked
GROUP BY payment_id, settled_on
