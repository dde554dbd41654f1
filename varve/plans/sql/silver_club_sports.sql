WITH pairs AS (
    SELECT *, xxhash64(club_id) AS club_rk
    FROM (SELECT club_id, unnest(sport_type_ids) AS sport_type_id, drop_date, landed_at FROM clubs)
    WHERE club_id IS NOT NULL AND sport_type_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY club_id, sport_type_id ORDER BY landed_at, drop_date
    ) = 1
)
SELECT xxhash64(sport_type_id, club_rk) AS CLSP_Rk,
       club_rk AS CLSP_CLB_Rk,
       xxhash64(sport_type_id) AS CLSP_SPTP_Rk,
       club_id AS CLSP_Club_Id,
       sport_type_id AS CLSP_SportType_Id,
       drop_date AS __START_AT,
       NULL::DATE AS __END_AT
FROM pairs
