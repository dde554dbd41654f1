WITH landed (table_name, id, key_day, drop_date, drop_row, landed_at) AS (
    SELECT 'sport_types', sport_type_id, NULL::DATE, drop_date, drop_row, landed_at
    FROM sport_types
    UNION ALL
    SELECT 'addresses', address_id, NULL::DATE, drop_date, drop_row, landed_at
    FROM addresses
    UNION ALL
    SELECT 'clubs', club_id, NULL::DATE, drop_date, drop_row, landed_at
    FROM clubs
    UNION ALL
    SELECT 'members', member_id, drop_date, drop_date, drop_row, landed_at
    FROM members
    UNION ALL
    SELECT 'affiliations', affiliation_id, drop_date, drop_date, drop_row, landed_at
    FROM affiliations
    UNION ALL
    SELECT 'memberships', membership_id, drop_date, drop_date, drop_row, landed_at
    FROM memberships
    UNION ALL
    SELECT 'membership_payments', payment_id, drop_date, drop_date, drop_row, landed_at
    FROM membership_payments
    UNION ALL
    SELECT 'competitions', competition_id, NULL::DATE, drop_date, drop_row, landed_at
    FROM competitions
    UNION ALL
    SELECT 'participation', participation_id, drop_date, drop_date, drop_row, landed_at
    FROM participation
    UNION ALL
    SELECT 'competition_waitlist', waitlist_id, drop_date, drop_date, drop_row, landed_at
    FROM competition_waitlist
    UNION ALL
    SELECT 'results', result_id, NULL::DATE, drop_date, drop_row, landed_at
    FROM results
    UNION ALL
    SELECT 'weather_readings', club_id, weather_date, drop_date, drop_row, landed_at
    FROM weather_readings
), checked AS (
    SELECT *, row_number() OVER (
        PARTITION BY table_name, id, key_day ORDER BY landed_at, drop_date, drop_row
    ) = 1 AS kept
    FROM landed
)
SELECT table_name, drop_date,
       count(*) AS landed_rows,
       count(*) FILTER (kept) AS bronze_rows,
       count(*) FILTER (kept AND id IS NULL) AS warned_rows
FROM checked
GROUP BY table_name, drop_date
