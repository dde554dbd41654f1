SELECT xxhash64(membership_id) AS MEMB_Rk,
       xxhash64(member_id) AS MEMB_MEM_Rk,
       membership_id AS MEMB_Membership_Id,
       member_id AS MEMB_Member_Id,
       nullif(trim(membership_type, ' '), '') AS MEMB_MembershipType_Code,
       nullif(trim(status, ' '), '') AS MEMB_Status_Code,
       start_date AS MEMB_StartDate_Dt,
       end_date AS MEMB_EndDate_Dt,
       price_nok AS MEMB_PriceNok_Dec,
       created_at AS MEMB_CreatedAt_Ts,
       updated_at AS MEMB_UpdatedAt_Ts,
       drop_date AS __START_AT,
       lead(drop_date) OVER (PARTITION BY membership_id ORDER BY drop_date) AS __END_AT
FROM daily_memberships
