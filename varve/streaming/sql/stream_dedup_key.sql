SELECT weather_date, club_id, landed_at, drop_date, station_id, avg_temp_c, precip_mm
FROM first_weather_readings
