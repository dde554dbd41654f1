WITH base AS (
    SELECT * EXCLUDE (drop_date, drop_row, landed_at)
    FROM members
    WHERE drop_date < DATE '2025-03-03'
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY drop_date DESC, drop_row DESC) = 1
), batch AS (
    SELECT * EXCLUDE (drop_date, drop_row, landed_at)
    FROM daily_members
    WHERE drop_date = DATE '2025-03-03'
), moves AS (
    SELECT member_id FROM batch JOIN base USING (member_id)
    WHERE batch.address_id IS NOT NULL AND batch.address_id IS DISTINCT FROM base.address_id
)
SELECT base.* REPLACE (coalesce(batch.last_name, base.last_name) AS last_name,
                       coalesce(batch.address_id, base.address_id) AS address_id),
       CASE WHEN moves.member_id IS NOT NULL AND batch.last_name <> base.last_name
                THEN 'moved_renamed'
            WHEN moves.member_id IS NOT NULL THEN 'moved'
            WHEN batch.last_name <> base.last_name THEN 'renamed'
            ELSE 'none' END AS change_kind
FROM base LEFT JOIN batch USING (member_id) LEFT JOIN moves USING (member_id)
UNION ALL
SELECT *, 'new' FROM batch ANTI JOIN base USING (member_id)
