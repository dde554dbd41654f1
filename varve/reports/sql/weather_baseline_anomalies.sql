WITH placed AS (
    SELECT weather_date, club_id, avg_temp_c, if(isfinite(latitude), latitude, 60) AS latitude
    FROM current_weather_readings
    LEFT JOIN current_clubs USING (club_id)
    LEFT JOIN current_addresses USING (address_id)
)
SELECT weather_date, club_id, latitude,
       6 + 10 * sin(2 * pi() * (dayofyear(weather_date) - 200) / 365)
           - 0.25 * greatest(latitude - 58, 0) AS baseline_c,
       if(isfinite(avg_temp_c), avg_temp_c - baseline_c, NULL) AS anomaly_c
FROM placed
