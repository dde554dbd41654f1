WITH podiums AS (
    SELECT sport_type_id, year(end_date)::INT AS season_year, club_id,
           row_number() OVER (
               PARTITION BY competition_id
               ORDER BY if(is_timed, time_seconds, NULL), if(is_timed, NULL, score) DESC, result_id
           ) AS place
    FROM current_results
    JOIN current_participation AS entry USING (participation_id)
    JOIN current_competitions AS contest USING (competition_id)
    JOIN current_sport_types USING (sport_type_id)
    WHERE entry.status IN ('checked_in', 'registered') AND contest.status = 'completed'
      AND end_date IS NOT NULL AND if(is_timed, time_seconds, score) IS NOT NULL
    QUALIFY place <= 3
), medals AS (
    SELECT sport_type_id, season_year, club_id, count(*) FILTER (place = 1) AS n_gold,
           count(*) FILTER (place = 2) AS n_silver, count(*) FILTER (place = 3) AS n_bronze
    FROM podiums
    WHERE club_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (
    PARTITION BY sport_type_id, season_year ORDER BY n_gold DESC, n_silver DESC, n_bronze DESC
)::INT AS standing
FROM medals
