WITH slugs AS (
    SELECT member_id,
           regexp_replace(replace(translate(lower(first_name), 'øå', 'oa'), 'æ', 'ae'),
                          '[^\p{L}\p{N}]', '', 'g') AS first_slug,
           regexp_replace(replace(translate(lower(last_name), 'øå', 'oa'), 'æ', 'ae'),
                          '[^\p{L}\p{N}]', '', 'g') AS last_slug,
           first_slug || '.' || last_slug AS mailbox
    FROM current_members
)
SELECT *, count(*) OVER (PARTITION BY mailbox) AS n_sharing
FROM slugs
