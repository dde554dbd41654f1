SELECT xxhash64(waitlist_id) AS COWL_Rk,
       xxhash64(competition_id) AS COWL_COMP_Rk,
       xxhash64(member_id) AS COWL_MEM_Rk,
       xxhash64(club_id) AS COWL_CLB_Rk,
       xxhash64(promoted_participation_id) AS COWL_PART_Rk,
       waitlist_id AS COWL_Waitlist_Id,
       competition_id AS COWL_Competition_Id,
       member_id AS COWL_Member_Id,
       club_id AS COWL_Club_Id,
       added_at AS COWL_AddedAt_Ts,
       nullif(trim(status, ' '), '') AS COWL_Status_Code,
       promoted_participation_id AS COWL_PromotedParticipation_Id,
       updated_at AS COWL_UpdatedAt_Ts,
       drop_date AS __START_AT,
       lead(drop_date) OVER (PARTITION BY waitlist_id ORDER BY drop_date) AS __END_AT
FROM daily_competition_waitlist
