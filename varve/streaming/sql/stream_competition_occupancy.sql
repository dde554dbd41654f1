SELECT competition_id,
       count(*) FILTER (entry.status = 'registered') AS n_registered,
       count(*) FILTER (entry.status = 'checked_in') AS n_checked_in,
       count(*) FILTER (entry.status = 'dns') AS n_dns,
       count(*) FILTER (entry.status = 'cancelled') AS n_cancelled,
       count(*) - n_registered - n_checked_in - n_dns - n_cancelled AS n_other,
       capacity,
       try_cast(capacity::HUGEINT - count(*) FILTER (entry.status <> 'cancelled') AS BIGINT)
           AS free_spots
FROM current_participation AS entry LEFT JOIN current_competitions USING (competition_id)
GROUP BY competition_id, capacity
