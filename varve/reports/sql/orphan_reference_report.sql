WITH pointers (table_name, column_name, ids, parent_ids) AS (
    SELECT 'members', 'address_id', list(address_id),
           (SELECT list(address_id) FROM addresses)
    FROM current_members
    UNION ALL
    SELECT 'clubs', 'address_id', list(address_id),
           (SELECT list(address_id) FROM addresses)
    FROM current_clubs
    UNION ALL
    SELECT 'competitions', 'address_id', list(address_id),
           (SELECT list(address_id) FROM addresses)
    FROM current_competitions
    UNION ALL
    SELECT 'affiliations', 'member_id', list(member_id),
           (SELECT list(member_id) FROM members)
    FROM current_affiliations
    UNION ALL
    SELECT 'memberships', 'member_id', list(member_id),
           (SELECT list(member_id) FROM members)
    FROM current_memberships
    UNION ALL
    SELECT 'membership_payments', 'member_id', list(member_id),
           (SELECT list(member_id) FROM members)
    FROM current_membership_payments
    UNION ALL
    SELECT 'participation', 'member_id', list(member_id),
           (SELECT list(member_id) FROM members)
    FROM current_participation
    UNION ALL
    SELECT 'competition_waitlist', 'member_id', list(member_id),
           (SELECT list(member_id) FROM members)
    FROM current_competition_waitlist
    UNION ALL
    SELECT 'affiliations', 'club_id', list(club_id),
           (SELECT list(club_id) FROM clubs)
    FROM current_affiliations
    UNION ALL
    SELECT 'participation', 'club_id', list(club_id),
           (SELECT list(club_id) FROM clubs)
    FROM current_participation
    UNION ALL
    SELECT 'competition_waitlist', 'club_id', list(club_id),
           (SELECT list(club_id) FROM clubs)
    FROM current_competition_waitlist
    UNION ALL
    SELECT 'participation', 'competition_id', list(competition_id),
           (SELECT list(competition_id) FROM competitions)
    FROM current_participation
    UNION ALL
    SELECT 'competition_waitlist', 'competition_id', list(competition_id),
           (SELECT list(competition_id) FROM competitions)
    FROM current_competition_waitlist
    UNION ALL
    SELECT 'membership_payments', 'membership_id', list(membership_id),
           (SELECT list(membership_id) FROM memberships)
    FROM current_membership_payments
    UNION ALL
    SELECT 'competitions', 'host_club_id', list(host_club_id),
           (SELECT list(club_id) FROM clubs)
    FROM current_competitions
    UNION ALL
    SELECT 'competitions', 'sport_type_id', list(sport_type_id),
           (SELECT list(sport_type_id) FROM sport_types)
    FROM current_competitions
    UNION ALL
    SELECT 'competition_waitlist', 'promoted_participation_id', list(promoted_participation_id),
           (SELECT list(participation_id) FROM participation)
    FROM current_competition_waitlist
    UNION ALL
    SELECT 'results', 'participation_id', list(participation_id),
           (SELECT list(participation_id) FROM participation)
    FROM current_results
), orphans AS (
    SELECT table_name, column_name, count(id) AS orphan_rows, count(DISTINCT id) AS orphan_ids
    FROM (SELECT table_name, column_name, unnest(ids) AS id FROM pointers)
    ANTI JOIN (SELECT table_name, column_name, unnest(parent_ids) AS id FROM pointers)
        USING (table_name, column_name, id)
    GROUP BY ALL
)
SELECT table_name, column_name,
       coalesce(len(ids), 0) AS n_rows,
       coalesce(len(ids) - list_count(ids), 0) AS null_rows,
       coalesce(orphan_rows, 0) AS orphan_rows,
       coalesce(orphan_ids, 0) AS orphan_ids
FROM pointers LEFT JOIN orphans USING (table_name, column_name)
