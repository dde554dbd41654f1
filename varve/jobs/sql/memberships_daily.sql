WITH after_expiry AS (
    SELECT * REPLACE (
               if(status = 'active' AND end_date < DATE '2025-03-03', 'expired', status) AS status
           ),
           status AS old_status
    FROM current_memberships
), ages AS (
    SELECT member_id, created_at, (DATE '2025-03-03' - birth_date) / 365.25 AS age
    FROM current_members
), newcomers AS (
    SELECT member_id FROM ages
    ANTI JOIN (SELECT member_id FROM after_expiry WHERE status = 'active') USING (member_id)
    WHERE created_at = DATE '2025-03-03'
), lapsed AS (
    SELECT member_id, membership_type FROM after_expiry ANTI JOIN newcomers USING (member_id)
    WHERE member_id IS NOT NULL AND status = 'expired' AND end_date = DATE '2025-03-02'
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY membership_id DESC) = 1
), starting AS (
    SELECT 'new' AS change_kind, member_id, 'trial' AS old_type FROM newcomers
    UNION ALL
    SELECT 'renewed', member_id, membership_type FROM lapsed
    WHERE ('0x' || left(md5('2025-03-03:' || member_id), 8))::BIGINT / 4294967296
        < CASE membership_type WHEN 'adult' THEN 0.80 WHEN 'youth' THEN 0.80
                               WHEN 'senior' THEN 0.74 WHEN 'trial' THEN 0.62 ELSE 0.65 END
), typed AS (
    SELECT change_kind,
           try_cast(member_id::HUGEINT * 100000000 + 20250303 AS BIGINT) AS membership_id,
           member_id,
           CASE WHEN old_type IS DISTINCT FROM 'trial' THEN old_type
                WHEN age < 19 THEN 'youth'
                WHEN age >= 67 THEN 'senior'
                ELSE 'adult' END AS membership_type
    FROM starting LEFT JOIN ages USING (member_id)
)
SELECT 'expired' AS change_kind, membership_id, member_id, membership_type, status, start_date,
       end_date, price_nok
FROM after_expiry
WHERE status <> old_status
UNION ALL
SELECT *, 'active', DATE '2025-03-03', DATE '2025-03-03' + 365,
       CASE membership_type WHEN 'youth' THEN 550 WHEN 'adult' THEN 1250 WHEN 'senior' THEN 850
                            WHEN 'family' THEN 2200 ELSE 1200 END
FROM typed
WHERE membership_id IS NOT NULL
