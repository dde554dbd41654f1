WITH children AS (
    SELECT 'memberships' AS entity, membership_id AS record_id, drop_date, landed_at, member_id,
           NULL::BIGINT AS membership_id
    FROM daily_memberships
    UNION ALL
    SELECT 'membership_payments', payment_id, drop_date, landed_at, member_id, membership_id
    FROM daily_membership_payments
), resolved AS (
    SELECT *,
           (
               SELECT max(parent.drop_date) FROM members AS parent
               WHERE parent.member_id = child.member_id AND parent.drop_date <= child.drop_date
                 AND (parent.landed_at < DATE '2025-02-15' OR child.landed_at >= DATE '2025-02-15')
           ) AS member_valid_from,
           (
               SELECT max(parent.drop_date) FROM memberships AS parent
               WHERE parent.membership_id = child.membership_id
                 AND parent.drop_date <= child.drop_date
                 AND (parent.landed_at < DATE '2025-02-15' OR child.landed_at >= DATE '2025-02-15')
           ) AS membership_valid_from
    FROM children AS child
)
SELECT entity, record_id, drop_date AS valid_from,
       lead(drop_date) OVER (PARTITION BY entity, record_id ORDER BY drop_date) AS valid_to,
       CASE WHEN member_valid_from IS NOT NULL THEN xxhash64(member_id) END AS member_rk,
       member_valid_from,
       CASE WHEN membership_valid_from IS NOT NULL THEN xxhash64(membership_id) END
           AS membership_rk,
       membership_valid_from
FROM resolved
