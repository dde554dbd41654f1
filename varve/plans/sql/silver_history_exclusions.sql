WITH states (entity, record_id, drop_date, texts, other_values, address_id, email, phone, status,
             bib_number) AS (
    SELECT 'members', member_id, drop_date,
           [first_name, last_name, gender, nationality, country_of_birth],
           row(moved_to_norway, moved_to_norway_year, address_id, birth_date, created_at,
               marketing_opt_in)::VARCHAR,
           address_id, email, phone, NULL, NULL
    FROM daily_members
    UNION ALL
    SELECT 'participation', participation_id, drop_date, [status, source],
           row(competition_id, member_id, club_id, registered_at, status_updated_at)::VARCHAR,
           NULL, NULL, NULL, status, bib_number
    FROM daily_participation
    UNION ALL
    SELECT 'memberships', membership_id, drop_date, [], drop_date::VARCHAR,
           NULL, NULL, NULL, status, NULL
    FROM daily_memberships
), marked AS (
    SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER (
               PARTITION BY entity, record_id ORDER BY drop_date
           ) AS opens
    FROM (
        SELECT *,
               [other_values] || list_transform(texts, lambda t: coalesce(trim(t, ' '), '')) AS tracked
        FROM states
    )
), last_states AS (
    SELECT *,
           max(drop_date) FILTER (opens) OVER timeline AS valid_from,
           lead(drop_date) OVER timeline AS valid_to
    FROM marked
    WINDOW timeline AS (PARTITION BY entity, record_id ORDER BY drop_date)
    QUALIFY lead(opens, 1, true) OVER timeline
)
SELECT entity, record_id, valid_from, valid_to, address_id,
       nullif(trim(email, ' '), '') AS email,
       nullif(trim(phone, ' '), '') AS phone,
       nullif(trim(status, ' '), '') AS status,
       bib_number
FROM last_states
