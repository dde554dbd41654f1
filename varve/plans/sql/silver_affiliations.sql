SELECT xxhash64(affiliation_id) AS AFF_Rk,
       xxhash64(member_id) AS AFF_MEM_Rk,
       xxhash64(club_id) AS AFF_CLB_Rk,
       affiliation_id AS AFF_Affiliation_Id,
       member_id AS AFF_Member_Id,
       club_id AS AFF_Club_Id,
       start_date AS AFF_StartDate_Dt,
       end_date AS AFF_EndDate_Dt,
       nullif(trim(reason, ' '), '') AS AFF_Reason_Desc,
       created_at AS AFF_CreatedAt_Ts,
       updated_at AS AFF_UpdatedAt_Ts,
       drop_date AS __START_AT,
       lead(drop_date) OVER (PARTITION BY affiliation_id ORDER BY drop_date) AS __END_AT
FROM daily_affiliations
