SELECT CASE WHEN precip_mm IS NULL OR snow_cm IS NULL OR isnan(precip_mm) OR isnan(snow_cm)
                THEN 'unknown'
            WHEN precip_mm = 0 AND snow_cm = 0 THEN 'clear'
            WHEN snow_cm > 0 THEN 'snow'
            WHEN precip_mm > 20 THEN 'heavy_rain'
            ELSE 'rain' END AS condition,
       CASE is_outdoor WHEN true THEN 'outdoor' WHEN false THEN 'indoor' ELSE 'unknown' END
           AS setting,
       count(DISTINCT competition_id) AS n_competitions, count(*) AS n_entries,
       count(*) FILTER (entry.status = 'dns') AS n_dns, n_dns / n_entries AS dns_rate
FROM current_participation AS entry
JOIN current_competitions USING (competition_id)
LEFT JOIN current_weather_readings AS reading
    ON reading.club_id = host_club_id AND weather_date = start_date
WHERE entry.status IN ('checked_in', 'dns')
GROUP BY condition, setting
