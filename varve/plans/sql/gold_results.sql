SELECT xxhash64(result_id) AS RES_Rk,
       xxhash64(participation_id) AS RES_PART_Rk,
       result_id,
       participation_id,
       score,
       time_seconds,
       nullif(trim(notes, ' '), '') AS notes,
       recorded_at,
       corrected_at
FROM first_results
