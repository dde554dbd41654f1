WITH counted AS (
    SELECT user_id, ts, nullif(trim(event_type, ' '), '') AS kind
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, ts ORDER BY event_id DESC, kind DESC NULLS LAST
    ) = 1
), marked AS (
    SELECT *, row_number() OVER timeline = 1 OR kind IS DISTINCT FROM lag(kind) OVER timeline
        AS opens
    FROM counted
    WINDOW timeline AS (PARTITION BY user_id ORDER BY ts)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts) AS version_no FROM marked
)
SELECT user_id, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY user_id ORDER BY version_no) AS valid_to,
       kind AS event_type, count(*) AS n_events
FROM numbered
GROUP BY user_id, version_no, kind
