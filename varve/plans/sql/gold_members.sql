SELECT xxhash64(member_id) AS MEM_Rk,
       xxhash64(address_id) AS MEM_ADR_Rk,
       member_id,
       address_id,
       nullif(trim(first_name, ' '), '') AS first_name,
       nullif(trim(last_name, ' '), '') AS last_name,
       nullif(trim(gender, ' '), '') AS gender,
       nullif(trim(nationality, ' '), '') AS nationality,
       nullif(trim(country_of_birth, ' '), '') AS country_of_birth,
       moved_to_norway AS has_relocated,
       moved_to_norway_year AS relocation_year,
       nullif(trim(email, ' '), '') AS email,
       nullif(trim(phone, ' '), '') AS phone,
       birth_date,
       marketing_opt_in AS accepts_marketing,
       created_at
FROM current_members
