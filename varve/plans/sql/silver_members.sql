SELECT xxhash64(member_id) AS MEM_Rk,
       xxhash64(address_id) AS MEM_ADR_Rk,
       member_id AS MEM_Member_Id,
       nullif(trim(first_name, ' '), '') AS MEM_FirstName_Name,
       nullif(trim(last_name, ' '), '') AS MEM_LastName_Name,
       nullif(trim(gender, ' '), '') AS MEM_Gender_Code,
       nullif(trim(nationality, ' '), '') AS MEM_Nationality_Name,
       nullif(trim(country_of_birth, ' '), '') AS MEM_CountryOfBirth_Name,
       moved_to_norway AS MEM_HasRelocated_Flag,
       moved_to_norway_year AS MEM_RelocationYear_No,
       address_id AS MEM_Address_Id,
       nullif(trim(email, ' '), '') AS MEM_Email_Desc,
       birth_date AS MEM_BirthDate_Dt,
       created_at AS MEM_CreatedAt_Ts,
       nullif(trim(phone, ' '), '') AS MEM_Phone_Desc,
       marketing_opt_in AS MEM_AcceptsMarketing_Flag,
       drop_date AS __START_AT,
       lead(drop_date) OVER (PARTITION BY member_id ORDER BY drop_date) AS __END_AT
FROM daily_members
