SELECT club_id,
       ('0x' || left(md5('20200101:' || club_id), 8))::BIGINT / 4294967296 < 0.785 AS is_monitored,
       CASE WHEN is_monitored
           THEN 'ST-' || lpad(club_id::VARCHAR, greatest(8, length(club_id::VARCHAR))::INT, '0')
       END AS station_id,
       DATE '2025-03-03' AS installed_date
FROM (SELECT DISTINCT club_id FROM clubs WHERE club_id IS NOT NULL)
