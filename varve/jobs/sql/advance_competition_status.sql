SELECT competition_id, status AS old_status,
       if(status = 'scheduled' AND end_date < DATE '2025-03-03', 'completed', status) AS new_status,
       new_status IS DISTINCT FROM old_status AS changed,
       (new_status = 'scheduled' AND start_date - DATE '2025-03-03' BETWEEN 0 AND 14) IS TRUE
           AS is_upcoming,
       (new_status = 'completed' AND DATE '2025-03-03' - end_date BETWEEN 1 AND 3) IS TRUE
           AS awaits_results,
       (new_status = 'completed' AND DATE '2025-03-03' - end_date > 7) IS TRUE AS results_official
FROM current_competitions
