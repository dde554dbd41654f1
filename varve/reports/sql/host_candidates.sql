WITH offers AS (
    SELECT DISTINCT club_id, unnest(sport_type_ids) AS sport_type_id,
           coalesce(county_name, 'unknown') AS county_name,
           coalesce(municipality_name, 'unknown') AS municipality_name
    FROM current_clubs LEFT JOIN current_addresses USING (address_id)
)
SELECT sport_type_id, county_name, municipality_name, sport_type_name,
       list(club_id ORDER BY club_id) AS club_ids, count(*) AS n_clubs,
       sum(count(*)) OVER (PARTITION BY sport_type_id, county_name)::BIGINT AS n_clubs_in_county
FROM offers JOIN current_sport_types USING (sport_type_id)
GROUP BY sport_type_id, county_name, municipality_name, sport_type_name
