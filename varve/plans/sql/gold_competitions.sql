SELECT xxhash64(competition_id) AS COMP_Rk,
       xxhash64(address_id) AS COMP_ADR_Rk,
       xxhash64(host_club_id) AS COMP_CLB_Rk,
       xxhash64(sport_type_id) AS COMP_SPTP_Rk,
       competition_id,
       sport_type_id,
       host_club_id,
       address_id,
       nullif(trim(name, ' '), '') AS competition_name,
       nullif(trim(venue, ' '), '') AS venue,
       nullif(trim(level, ' '), '') AS level,
       nullif(trim(status, ' '), '') AS status,
       capacity,
       start_date,
       end_date,
       registration_deadline,
       entry_fee_nok,
       prize_pool_nok,
       is_outdoor,
       created_at,
       updated_at
FROM first_competitions
