WITH runs AS (
    SELECT unnest([DATE '2024-12-31', DATE '2025-01-31', DATE '2025-03-03']) AS run_date
), readings AS (
    SELECT * FROM weather_readings JOIN runs ON drop_date <= run_date
    WHERE club_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, weather_date, club_id ORDER BY drop_date DESC, drop_row DESC
    ) = 1
), sites AS (
    SELECT * FROM clubs JOIN runs ON drop_date <= run_date
    WHERE club_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, club_id ORDER BY drop_date DESC, drop_row DESC
    ) = 1
), places AS (
    SELECT * FROM addresses JOIN runs ON drop_date <= run_date
    WHERE address_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, address_id ORDER BY drop_date DESC, drop_row DESC
    ) = 1
), admitted AS (
    SELECT weather_date, club_id, run_date AS landed_on, sites.station_id, avg_temp_c, precip_mm,
           CASE WHEN precip_mm IS NULL OR snow_cm IS NULL OR isnan(precip_mm) OR isnan(snow_cm)
                    THEN NULL
                WHEN precip_mm = 0 AND snow_cm = 0 THEN 'clear'
                WHEN snow_cm > 0 THEN 'snow'
                WHEN precip_mm > 20 THEN 'heavy_rain'
                ELSE 'rain' END AS condition,
           municipality_name
    FROM readings JOIN sites USING (run_date, club_id) LEFT JOIN places USING (run_date, address_id)
    WHERE is_monitored
    QUALIFY row_number() OVER (PARTITION BY weather_date, club_id ORDER BY run_date) = 1
)
SELECT *,
       (SELECT min(run_date) FROM sites WHERE is_monitored AND station_id = admitted.station_id)
           AS station_landed_on,
       (SELECT min(run_date) FROM sites WHERE club_id = admitted.club_id) AS monitoring_landed_on
FROM admitted
