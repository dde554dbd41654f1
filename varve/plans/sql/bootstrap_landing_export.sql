WITH seeds AS (
    SELECT 'sport_types' AS table_name, count(*) AS seed_rows,
           count(DISTINCT sport_type_id) AS exported_rows
    FROM sport_types WHERE drop_date = DATE '2024-12-31'
    UNION ALL
    SELECT 'addresses' AS table_name, count(*) AS seed_rows,
           count(DISTINCT address_id) AS exported_rows
    FROM addresses WHERE drop_date = DATE '2024-12-31'
    UNION ALL
    SELECT 'clubs' AS table_name, count(*) AS seed_rows,
           count(DISTINCT club_id) AS exported_rows
    FROM clubs WHERE drop_date = DATE '2024-12-31'
    UNION ALL
    SELECT 'members' AS table_name, count(*) AS seed_rows,
           count(DISTINCT member_id) AS exported_rows
    FROM members WHERE drop_date = DATE '2024-12-31'
    UNION ALL
    SELECT 'affiliations' AS table_name, count(*) AS seed_rows,
           count(DISTINCT affiliation_id) AS exported_rows
    FROM affiliations WHERE drop_date = DATE '2024-12-31'
    UNION ALL
    SELECT 'memberships' AS table_name, count(*) AS seed_rows,
           count(DISTINCT membership_id) AS exported_rows
    FROM memberships WHERE drop_date = DATE '2024-12-31'
    UNION ALL
    SELECT 'membership_payments' AS table_name, count(*) AS seed_rows,
           count(DISTINCT payment_id) AS exported_rows
    FROM membership_payments WHERE drop_date = DATE '2024-12-31'
    UNION ALL
    SELECT 'competitions' AS table_name, count(*) AS seed_rows,
           count(DISTINCT competition_id) AS exported_rows
    FROM competitions WHERE drop_date = DATE '2024-12-31'
    UNION ALL
    SELECT 'participation' AS table_name, count(*) AS seed_rows,
           count(DISTINCT participation_id) AS exported_rows
    FROM participation WHERE drop_date = DATE '2024-12-31'
    UNION ALL
    SELECT 'competition_waitlist' AS table_name, count(*) AS seed_rows,
           count(DISTINCT waitlist_id) AS exported_rows
    FROM competition_waitlist WHERE drop_date = DATE '2024-12-31'
    UNION ALL
    SELECT 'results' AS table_name, count(*) AS seed_rows,
           count(DISTINCT result_id) AS exported_rows
    FROM results WHERE drop_date = DATE '2024-12-31'
    UNION ALL
    SELECT 'weather_readings' AS table_name, count(*) AS seed_rows,
           count(DISTINCT (weather_date, club_id)) AS exported_rows
    FROM weather_readings WHERE drop_date = DATE '2024-12-31'
)
SELECT table_name, table_name || '/2024-12-31' AS folder, seed_rows, exported_rows
FROM seeds
