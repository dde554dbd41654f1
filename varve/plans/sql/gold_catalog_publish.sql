WITH landed (entity, ids, landed_at) AS (
    SELECT 'sport_types', [sport_type_id], landed_at FROM sport_types
    UNION ALL
    SELECT 'addresses', [address_id], landed_at FROM addresses
    UNION ALL
    SELECT 'clubs', [club_id], landed_at FROM clubs
    UNION ALL
    SELECT 'members', [member_id], landed_at FROM members
    UNION ALL
    SELECT 'affiliations', [affiliation_id], landed_at FROM affiliations
    UNION ALL
    SELECT 'memberships', [membership_id], landed_at FROM memberships
    UNION ALL
    SELECT 'membership_payments', [payment_id], landed_at FROM membership_payments
    UNION ALL
    SELECT 'competitions', [competition_id], landed_at FROM competitions
    UNION ALL
    SELECT 'participation', [participation_id], landed_at FROM participation
    UNION ALL
    SELECT 'competition_waitlist', [waitlist_id], landed_at FROM competition_waitlist
    UNION ALL
    SELECT 'results', [result_id], landed_at FROM results
    UNION ALL
    SELECT 'club_sports', [club_id, unnest(sport_type_ids)], landed_at FROM clubs
), entities AS (
    SELECT unnest([
        'sport_types', 'addresses', 'clubs', 'club_sports', 'members', 'affiliations',
        'memberships', 'membership_payments', 'competitions', 'participation',
        'competition_waitlist', 'results'
    ]) AS entity
), versions (entity, id, drop_date, drop_row, landed_at, texts, other_values) AS (
    SELECT 'members', member_id, drop_date, drop_row, landed_at,
           [first_name, last_name, gender, nationality, country_of_birth, email, phone],
           row(moved_to_norway, moved_to_norway_year, address_id, birth_date, created_at,
            marketing_opt_in)::VARCHAR
    FROM members
    UNION ALL
    SELECT 'affiliations', affiliation_id, drop_date, drop_row, landed_at,
           [reason],
           row(member_id, club_id, start_date, end_date, created_at, updated_at)::VARCHAR
    FROM affiliations
    UNION ALL
    SELECT 'memberships', membership_id, drop_date, drop_row, landed_at,
           [membership_type, status],
           row(member_id, start_date, end_date, price_nok, created_at, updated_at)::VARCHAR
    FROM memberships
    UNION ALL
    SELECT 'membership_payments', payment_id, drop_date, drop_row, landed_at,
           [currency, method, status],
           row(membership_id, member_id, amount_nok, attempt, created_at, paid_at,
            updated_at)::VARCHAR
    FROM membership_payments
    UNION ALL
    SELECT 'participation', participation_id, drop_date, drop_row, landed_at,
           [status, source],
           row(competition_id, member_id, club_id, registered_at, status_updated_at,
            bib_number)::VARCHAR
    FROM participation
    UNION ALL
    SELECT 'competition_waitlist', waitlist_id, drop_date, drop_row, landed_at,
           [status],
           row(competition_id, member_id, club_id, added_at, promoted_participation_id,
            updated_at)::VARCHAR
    FROM competition_waitlist
), states AS (
    SELECT entity, id,
           last(state ORDER BY drop_date, drop_row) FILTER (landed_at < DATE '2025-03-02')
               AS earlier,
           last(state ORDER BY drop_date, drop_row) AS later
    FROM (
        SELECT *,
               [other_values] || list_transform(texts, lambda t: ifnull(trim(t, ' '), '')) AS state
        FROM versions
        WHERE id IS NOT NULL
    )
    GROUP BY entity, id
), sizes AS (
    SELECT entity,
           count(DISTINCT ids) FILTER (landed_at < DATE '2025-03-02') AS rows_before,
           count(DISTINCT ids) AS rows_after
    FROM entities LEFT JOIN (FROM landed WHERE list_count(ids) = len(ids)) USING (entity)
    GROUP BY entity
)
SELECT entity, rows_before, rows_after, rows_after - rows_before AS inserted_rows,
       (SELECT count(*) FROM states WHERE states.entity = sizes.entity AND earlier <> later)
           AS updated_rows
FROM sizes
