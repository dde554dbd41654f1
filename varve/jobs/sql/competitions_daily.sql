SELECT c.competition_id, c.sport_type_id, c.host_club_id, c.start_date,
       if(c.status = 'cancelled', 'cancelled', 'scheduled') AS status,
       greatest(c.registration_deadline, DATE '2025-03-03') AS registration_deadline,
       s.is_outdoor,
       coalesce(list_contains(h.sport_type_ids, c.sport_type_id), false) AS host_offers_sport,
       a.municipality_name AS host_municipality,
       a.county_name AS host_county,
       concat_ws(
           ' ',
           nullif(trim(a.municipality_name, ' '), ''),
           nullif(array_to_string(list_transform(
               string_split(trim(s.sport_type_name, ' '), ' '),
               lambda word: upper(word[1]) || lower(word[2:])
           ), ' '), ''),
           year(c.start_date)
       ) AS title
FROM current_competitions AS c
LEFT JOIN current_sport_types AS s ON s.sport_type_id = c.sport_type_id
LEFT JOIN current_clubs AS h ON h.club_id = c.host_club_id
LEFT JOIN current_addresses AS a ON a.address_id = h.address_id
WHERE c.competition_id IN (
    SELECT competition_id FROM competitions GROUP BY ALL HAVING min(drop_date) = DATE '2025-03-03'
)
