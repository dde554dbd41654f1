WITH rules(host, path, verdict) AS (
    VALUES
        ('org', '/', 'allow'),
        ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'),
        ('com', '/de/', 'block')
),
parts AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
),
winners AS (
    SELECT p.host, p.path, r.host || r.path AS rule, r.verdict
    FROM parts p
    JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY p.host, p.path ORDER BY length(rule) DESC) = 1
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN winners USING (host, path)
