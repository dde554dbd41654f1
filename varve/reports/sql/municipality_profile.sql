SELECT municipality_name, county_name, count(*) AS n_addresses,
       avg(latitude) FILTER (isfinite(latitude)) AS mean_latitude,
       avg(longitude) FILTER (isfinite(longitude)) AS mean_longitude,
       list_sort(list_distinct(list(postal_code))) AS postal_codes
FROM current_addresses
WHERE municipality_name IS NOT NULL AND county_name IS NOT NULL
GROUP BY ALL
