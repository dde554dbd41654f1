WITH states AS (
    SELECT member_id, drop_date,
           nullif(trim(first_name, ' '), '') AS first_name,
           nullif(trim(last_name, ' '), '') AS last_name,
           nullif(trim(gender, ' '), '') AS gender,
           nullif(trim(nationality, ' '), '') AS nationality,
           nullif(trim(country_of_birth, ' '), '') AS country_of_birth,
           moved_to_norway,
           moved_to_norway_year,
           address_id,
           nullif(trim(email, ' '), '') AS email,
           birth_date,
           created_at,
           nullif(trim(phone, ' '), '') AS phone,
           marketing_opt_in
    FROM daily_members
), marked AS (
    SELECT *, (first_name, last_name, gender, nationality, country_of_birth, moved_to_norway,
               moved_to_norway_year, address_id, email, birth_date, created_at, phone,
               marketing_opt_in) AS state,
           state IS DISTINCT FROM lag(state) OVER (PARTITION BY member_id ORDER BY drop_date)
               AS opens
    FROM states
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY member_id ORDER BY drop_date)::INT AS version_no
    FROM marked
)
SELECT member_id, version_no, min(drop_date) AS valid_from,
       lead(min(drop_date)) OVER (PARTITION BY member_id ORDER BY version_no) AS valid_to,
       count(*) AS n_drops, last_name, address_id, email
FROM numbered
GROUP BY member_id, version_no, last_name, address_id, email
