WITH shifted AS (
    SELECT result_id, participation_id, score AS old_score, time_seconds AS old_time,
           md5('2025-03-03:' || participation_id) AS digest,
           score + ('0x' || digest[1:8])::BIGINT % 3 - 1 AS raw_score,
           time_seconds + ('0x' || digest[9:16])::BIGINT % 9 - 4 AS raw_time
    FROM current_results
)
SELECT result_id, participation_id,
       if(raw_score < 0, 0, raw_score) AS score,
       if(raw_time < 1, 1, raw_time) AS time_seconds,
       score IS DISTINCT FROM old_score OR time_seconds IS DISTINCT FROM old_time AS changed
FROM shifted
