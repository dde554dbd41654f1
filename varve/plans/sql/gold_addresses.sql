SELECT xxhash64(address_id) AS ADR_Rk,
       address_id,
       nullif(trim(country, ' '), '') AS country,
       nullif(trim(county_name, ' '), '') AS county,
       nullif(trim(municipality_name, ' '), '') AS municipality,
       nullif(trim(postal_code, ' '), '') AS postal_code,
       nullif(trim(street_address, ' '), '') AS street_address,
       latitude,
       longitude
FROM first_addresses
