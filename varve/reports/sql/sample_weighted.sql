WITH candidates AS (
    SELECT member_id, (DATE '2025-03-03' - birth_date) / 365.25 AS age,
           CASE WHEN age < 13 THEN 0.25 WHEN age < 19 THEN 1.25 WHEN age < 36 THEN 1.10
                WHEN age < 56 THEN 0.90 ELSE 0.65 END::DOUBLE AS weight,
           ('0x' || left(md5('42:' || member_id), 8))::BIGINT / 4294967296 AS draw
    FROM current_members
    WHERE birth_date IS NOT NULL
)
SELECT member_id, weight,
       row_number() OVER (ORDER BY pow(draw, 1 / weight) DESC, member_id) AS pick_no
FROM candidates
QUALIFY pick_no <= count(*) OVER () // 10
