WITH lots AS (
    SELECT club_id, sport_type_id,
           ('0x' || left(md5('42:' || club_id), 8))::BIGINT / 4294967296 AS club_draw,
           ('0x' || left(md5('42:' || club_id || ':' || sport_type_id), 8))::BIGINT / 4294967296
               AS draw,
           if(popularity_weight > 0 AND isfinite(popularity_weight), popularity_weight, 1) AS weight
    FROM current_clubs, current_sport_types
)
SELECT club_id, sport_type_id, row_number() OVER (
    PARTITION BY club_id ORDER BY pow(draw, 1 / weight) DESC, sport_type_id
)::INT AS pick_no
FROM lots
QUALIFY pick_no <= CASE WHEN club_draw < 0.25 THEN 1 WHEN club_draw < 0.65 THEN 2
                        WHEN club_draw < 0.90 THEN 3 ELSE 4 END
