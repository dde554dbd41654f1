WITH club_sports AS (
    SELECT club_id, unnest(sport_type_ids) AS sport_type_id FROM clubs
), checked (table_name, rule_name, n_rows, passed_rows) AS (
    SELECT 'sport_types', 'sport_type_id not null', count(*),
           count(*) FILTER (sport_type_id IS NOT NULL) FROM sport_types
    UNION ALL
    SELECT 'addresses', 'address_id not null', count(*),
           count(*) FILTER (address_id IS NOT NULL) FROM addresses
    UNION ALL
    SELECT 'clubs', 'club_id not null', count(*),
           count(*) FILTER (club_id IS NOT NULL) FROM clubs
    UNION ALL
    SELECT 'members', 'member_id not null', count(*),
           count(*) FILTER (member_id IS NOT NULL) FROM members
    UNION ALL
    SELECT 'affiliations', 'affiliation_id not null', count(*),
           count(*) FILTER (affiliation_id IS NOT NULL) FROM affiliations
    UNION ALL
    SELECT 'memberships', 'membership_id not null', count(*),
           count(*) FILTER (membership_id IS NOT NULL) FROM memberships
    UNION ALL
    SELECT 'membership_payments', 'payment_id not null', count(*),
           count(*) FILTER (payment_id IS NOT NULL) FROM membership_payments
    UNION ALL
    SELECT 'competitions', 'competition_id not null', count(*),
           count(*) FILTER (competition_id IS NOT NULL) FROM competitions
    UNION ALL
    SELECT 'participation', 'participation_id not null', count(*),
           count(*) FILTER (participation_id IS NOT NULL) FROM participation
    UNION ALL
    SELECT 'competition_waitlist', 'waitlist_id not null', count(*),
           count(*) FILTER (waitlist_id IS NOT NULL) FROM competition_waitlist
    UNION ALL
    SELECT 'results', 'result_id not null', count(*),
           count(*) FILTER (result_id IS NOT NULL) FROM results
    UNION ALL
    SELECT 'weather_readings', 'weather_date not null', count(*),
           count(*) FILTER (weather_date IS NOT NULL) FROM weather_readings
    UNION ALL
    SELECT 'weather_readings', 'club_id not null', count(*),
           count(*) FILTER (club_id IS NOT NULL) FROM weather_readings
    UNION ALL
    SELECT 'club_sports', 'club_id not null', count(*),
           count(*) FILTER (club_id IS NOT NULL) FROM club_sports
    UNION ALL
    SELECT 'club_sports', 'sport_type_id not null', count(*),
           count(*) FILTER (sport_type_id IS NOT NULL) FROM club_sports
    UNION ALL
    SELECT 'memberships', 'dates in order', count(*),
           count(*) FILTER (end_date >= start_date) FROM memberships
    UNION ALL
    SELECT 'competitions', 'dates in order', count(*),
           count(*) FILTER (end_date >= start_date) FROM competitions
)
SELECT table_name, rule_name, passed_rows, n_rows - passed_rows AS failed_rows
FROM checked
