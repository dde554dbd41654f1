SELECT xxhash64(club_id) AS CLB_Rk,
       xxhash64(address_id) AS CLB_ADR_Rk,
       club_id,
       address_id,
       nullif(trim(club_name, ' '), '') AS club_name,
       nullif(trim(club_type, ' '), '') AS club_type,
       nullif(trim(website, ' '), '') AS website,
       founded_year,
       nullif(trim(division, ' '), '') AS division,
       is_active,
       created_at
FROM first_clubs
