SELECT xxhash64(participation_id) AS PART_Rk,
       xxhash64(competition_id) AS PART_COMP_Rk,
       xxhash64(member_id) AS PART_MEM_Rk,
       xxhash64(club_id) AS PART_CLB_Rk,
       participation_id AS PART_Participation_Id,
       competition_id AS PART_Competition_Id,
       member_id AS PART_Member_Id,
       club_id AS PART_Club_Id,
       registered_at AS PART_RegisteredAt_Ts,
       nullif(trim(status, ' '), '') AS PART_Status_Code,
       status_updated_at AS PART_StatusUpdatedAt_Ts,
       nullif(trim(source, ' '), '') AS PART_Source_Code,
       bib_number AS PART_BibNumber_No,
       drop_date AS __START_AT,
       lead(drop_date) OVER (PARTITION BY participation_id ORDER BY drop_date) AS __END_AT
FROM daily_participation
