WITH dated AS (
    SELECT * FROM current_addresses
    JOIN (SELECT address_id, min(drop_date) AS first_drop FROM addresses GROUP BY ALL)
        USING (address_id)
), profiles AS (
    SELECT municipality_name, county_name, min(postal_code) AS least_code,
           avg(latitude) FILTER (isfinite(latitude)) AS mean_latitude,
           avg(longitude) FILTER (isfinite(longitude)) AS mean_longitude
    FROM dated
    WHERE first_drop < DATE '2025-03-03'
    GROUP BY ALL
)
SELECT address_id, street_address, coalesce(postal_code, least_code) AS postal_code,
       municipality_name, county_name, coalesce(country, 'Norway') AS country,
       coalesce(latitude, mean_latitude) AS latitude,
       coalesce(longitude, mean_longitude) AS longitude
FROM dated LEFT JOIN profiles USING (municipality_name, county_name)
WHERE first_drop = DATE '2025-03-03' AND drop_owner = 'members'
