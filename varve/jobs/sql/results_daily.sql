SELECT result_id, participation_id, competition_id,
       row_number() OVER (
           PARTITION BY competition_id
           ORDER BY if(is_timed, time_seconds, NULL) NULLS LAST,
                    if(is_timed, NULL, score) DESC NULLS LAST, result_id
       )::INT AS position,
       score, time_seconds, false AS is_official,
       result_id NOT IN (
           SELECT result_id FROM results WHERE results.drop_date < DATE '2025-03-03'
       ) AS is_new
FROM current_results
JOIN current_participation AS entry USING (participation_id)
JOIN current_competitions AS contest USING (competition_id)
LEFT JOIN current_sport_types USING (sport_type_id)
WHERE entry.status IN ('checked_in', 'registered')
  AND contest.status = 'completed' AND end_date BETWEEN DATE '2025-02-28' AND DATE '2025-03-02'
