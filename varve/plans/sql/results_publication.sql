WITH runs AS (
    SELECT unnest([DATE '2025-03-02', DATE '2025-03-03', DATE '2025-03-08', DATE '2025-03-09'])
        AS run_date
), sheets AS (
    SELECT * FROM results JOIN runs ON landed_at::DATE <= run_date
    WHERE result_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, result_id ORDER BY drop_date DESC, drop_row DESC
    ) = 1
), entries AS (
    SELECT * FROM participation JOIN runs ON landed_at::DATE <= run_date
    WHERE participation_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, participation_id ORDER BY drop_date DESC, drop_row DESC
    ) = 1
), contests AS (
    SELECT * FROM competitions JOIN runs ON landed_at::DATE <= run_date
    WHERE competition_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, competition_id ORDER BY drop_date DESC, drop_row DESC
    ) = 1
), sports AS (
    SELECT * FROM sport_types JOIN runs ON landed_at::DATE <= run_date
    WHERE sport_type_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, sport_type_id ORDER BY drop_date DESC, drop_row DESC
    ) = 1
), ranked AS (
    SELECT run_date, result_id, run_date - end_date > 7 AS is_official,
           row_number() OVER (
               PARTITION BY run_date, competition_id
               ORDER BY CASE WHEN is_timed THEN time_seconds ELSE -(score::BIGINT) END NULLS LAST,
                        result_id
           )::INTEGER AS position
    FROM sheets
    JOIN entries USING (run_date, participation_id)
    JOIN contests USING (run_date, competition_id)
    LEFT JOIN sports USING (run_date, sport_type_id)
    WHERE entries.status IN ('checked_in', 'registered') AND end_date < run_date
), published AS (
    SELECT result_id, run_date, score, time_seconds, position, is_official IS TRUE AS is_official
    FROM sheets LEFT JOIN ranked USING (run_date, result_id)
), changed AS (
    SELECT *, row(score, time_seconds, position, is_official)::VARCHAR AS state
    FROM published
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY result_id ORDER BY run_date)
)
SELECT result_id, run_date AS valid_from,
       lead(run_date) OVER (PARTITION BY result_id ORDER BY run_date) AS valid_to,
       score, time_seconds, position, is_official
FROM changed
