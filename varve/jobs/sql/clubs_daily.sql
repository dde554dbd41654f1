SELECT club_id, club_name,
       'https://' || replace(lower(club_name), ' ', '') || '.example' AS website,
       (SELECT coalesce(max(address_id), 0) FROM addresses)
           + row_number() OVER (ORDER BY club_id) AS address_id,
       coalesce(nullif(street_address, ''), club_name || ' klubbhus') AS street_address,
       postal_code, municipality_name, county_name
FROM current_clubs LEFT JOIN current_addresses USING (address_id)
WHERE club_id IN (
    SELECT club_id FROM clubs GROUP BY club_id HAVING min(drop_date) = DATE '2025-03-03'
)
