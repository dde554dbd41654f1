WITH seen AS (
    SELECT *
    FROM (
        SELECT *, unnest([DATE '2024-12-31', DATE '2025-01-31', DATE '2025-03-03']) AS added_on
        FROM clubs
    )
    WHERE club_id IS NOT NULL AND drop_date <= added_on
    QUALIFY row_number() OVER (
        PARTITION BY added_on, club_id ORDER BY drop_date DESC, drop_row DESC
    ) = 1
)
SELECT station_id, club_id, installed_date, decommissioned_date,
       decommissioned_date IS NULL AS is_active, added_on
FROM seen
WHERE is_monitored AND station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY added_on, club_id) = 1
