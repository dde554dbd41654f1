SELECT member_id, affiliation_id, club_id, municipality_name, county_name,
       floor((DATE '2025-03-03' - birth_date) / 365.25)::INT AS age,
       CASE WHEN age < 13 THEN 0.25 WHEN age < 19 THEN 1.25 WHEN age < 36 THEN 1.10
            WHEN age < 56 THEN 0.90 WHEN age >= 56 THEN 0.65 END::DOUBLE AS weight
FROM current_members
LEFT JOIN current_addresses USING (address_id)
LEFT JOIN (SELECT * FROM current_affiliations WHERE end_date IS NULL) USING (member_id)
WHERE member_id IN (SELECT member_id FROM current_memberships WHERE status = 'active')
