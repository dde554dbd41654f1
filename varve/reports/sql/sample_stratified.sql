SELECT member_id, floor((DATE '2025-03-03' - birth_date) / 365.25)::INT AS age,
       CASE WHEN age <= 27 THEN 0.035 WHEN age <= 40 THEN 0.1 ELSE 0.025 END::DOUBLE AS rate
FROM current_members
WHERE age BETWEEN 20 AND 55
  AND ('0x' || left(md5('42:' || member_id), 8))::BIGINT / 4294967296 < rate
