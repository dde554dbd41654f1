SELECT result_id, score, time_seconds,
       member_id, nullif(trim(last_name, ' '), '') AS last_name,
       club_id, nullif(trim(club_name, ' '), '') AS club_name,
       competition_id, nullif(trim(name, ' '), '') AS competition_name, start_date,
       nullif(trim(sport_type_name, ' '), '') AS sport_type_name
FROM current_results
LEFT JOIN current_participation USING (participation_id)
LEFT JOIN current_members USING (member_id)
LEFT JOIN current_clubs USING (club_id)
LEFT JOIN current_competitions USING (competition_id)
LEFT JOIN current_sport_types USING (sport_type_id)
