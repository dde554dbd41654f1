WITH states AS (
    SELECT * REPLACE (nullif(trim(status, ' '), '') AS status,
                      nullif(trim(source, ' '), '') AS source)
    FROM daily_participation
), marked AS (
    SELECT *, (competition_id, member_id, club_id, registered_at, status, source) AS state,
           state IS DISTINCT FROM lag(state) OVER (PARTITION BY participation_id ORDER BY drop_date)
               AS opens
    FROM states
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY participation_id ORDER BY drop_date) AS version_no
    FROM marked
)
SELECT participation_id, min(drop_date) AS valid_from,
       lead(min(drop_date)) OVER (PARTITION BY participation_id ORDER BY version_no) AS valid_to,
       competition_id, status,
       last(bib_number ORDER BY drop_date) AS bib_number,
       last(status_updated_at ORDER BY drop_date) AS status_updated_at
FROM numbered
GROUP BY participation_id, version_no, competition_id, status
