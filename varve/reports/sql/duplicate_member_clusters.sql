WITH RECURSIVE contacts AS (
    SELECT member_id, birth_date, lower(trim(email, ' ')) AS email_key,
           regexp_replace(phone, '[^0-9]', '', 'g') AS phone_key
    FROM current_members
), links AS (
    SELECT a.member_id AS here, b.member_id AS there
    FROM contacts AS a JOIN contacts AS b USING (birth_date, email_key)
    WHERE email_key LIKE '%@%' AND email_key NOT LIKE '%.invalid'
    UNION
    SELECT a.member_id, b.member_id
    FROM contacts AS a JOIN contacts AS b USING (birth_date, phone_key)
    WHERE length(phone_key) >= 8
), reach (member_id, other) AS (
    SELECT member_id, member_id FROM contacts
    UNION
    SELECT member_id, there FROM reach JOIN links ON here = other
)
SELECT member_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY member_id
