WITH compared AS (
    SELECT *, start_date - 1 - max(end_date) OVER (
        PARTITION BY member_id ORDER BY start_date, membership_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS uncovered
    FROM current_memberships
    WHERE member_id IS NOT NULL AND end_date >= start_date
), numbered AS (
    SELECT *, count(*) FILTER (uncovered IS NULL OR uncovered > 0) OVER (
        PARTITION BY member_id ORDER BY start_date, membership_id
    )::INT AS spell_no
    FROM compared
)
SELECT member_id, spell_no, min(start_date) AS spell_start, max(end_date) AS spell_end,
       count(*) AS n_periods, coalesce(sum(price_nok), 0)::BIGINT AS total_nok,
       first(uncovered ORDER BY start_date, membership_id)::INT AS days_away
FROM numbered
GROUP BY member_id, spell_no
