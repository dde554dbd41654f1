WITH landed (entity, ids, version_day) AS (
    SELECT 'sport_types', [sport_type_id], NULL::DATE FROM sport_types
    UNION ALL
    SELECT 'addresses', [address_id], NULL::DATE FROM addresses
    UNION ALL
    SELECT 'clubs', [club_id], NULL::DATE FROM clubs
    UNION ALL
    SELECT 'members', [member_id], drop_date FROM members
    UNION ALL
    SELECT 'affiliations', [affiliation_id], drop_date FROM affiliations
    UNION ALL
    SELECT 'memberships', [membership_id], drop_date FROM memberships
    UNION ALL
    SELECT 'membership_payments', [payment_id], drop_date FROM membership_payments
    UNION ALL
    SELECT 'competitions', [competition_id], NULL::DATE FROM competitions
    UNION ALL
    SELECT 'participation', [participation_id], drop_date FROM participation
    UNION ALL
    SELECT 'competition_waitlist', [waitlist_id], drop_date FROM competition_waitlist
    UNION ALL
    SELECT 'results', [result_id], NULL::DATE FROM results
    UNION ALL
    SELECT 'club_sports', [club_id, unnest(sport_type_ids)], NULL::DATE FROM clubs
), bronze AS (
    SELECT entity, ids, list_count(ids) = len(ids) AS keyed, count(*) AS copies
    FROM landed
    GROUP BY entity, ids, version_day
), entities AS (
    SELECT unnest([
        'sport_types', 'addresses', 'clubs', 'club_sports', 'members', 'affiliations',
        'memberships', 'membership_payments', 'competitions', 'participation',
        'competition_waitlist', 'results'
    ]) AS entity
)
SELECT entity,
       coalesce(sum(copies), 0)::BIGINT AS landed_rows,
       count(copies) AS bronze_rows,
       count(*) FILTER (NOT keyed) AS rejected_rows,
       count(*) FILTER (keyed) AS silver_rows,
       count(DISTINCT ids) FILTER (keyed) AS gold_rows
FROM entities LEFT JOIN bronze USING (entity)
GROUP BY entity
