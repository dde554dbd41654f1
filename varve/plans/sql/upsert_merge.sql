SELECT participation_id, competition_id, member_id, club_id, registered_at, status,
       status_updated_at, source, bib_number,
       CASE WHEN drop_date < DATE '2025-02-24' THEN 'kept'
            WHEN first_drop < DATE '2025-02-24' THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM current_participation
JOIN (SELECT participation_id, min(drop_date) AS first_drop FROM participation GROUP BY ALL)
    USING (participation_id)
