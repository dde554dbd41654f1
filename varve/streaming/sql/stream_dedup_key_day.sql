SELECT participation_id, drop_date, landed_at, drop_row, competition_id, member_id, status
FROM participation
QUALIFY row_number() OVER (
    PARTITION BY participation_id, drop_date ORDER BY landed_at, drop_row
) = 1
