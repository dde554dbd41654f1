SELECT result_id, competition_id, member_id, score, time_seconds,
       row_number() OVER (
           PARTITION BY competition_id
           ORDER BY if(is_timed, time_seconds, NULL) NULLS LAST,
                    if(is_timed, NULL, score) DESC NULLS LAST, result_id
       )::INT AS position,
       DATE '2025-03-03' - end_date > 7 AS is_official
FROM current_results
JOIN current_participation AS entry USING (participation_id)
JOIN current_competitions AS contest USING (competition_id)
LEFT JOIN current_sport_types USING (sport_type_id)
WHERE entry.status IN ('checked_in', 'registered') AND end_date < DATE '2025-03-03'
