WITH compared AS (
    SELECT affiliation_id, member_id,
           count(*) OVER earlier AS n_earlier,
           count(*) FILTER (end_date IS NULL) OVER earlier AS n_endless,
           (start_date - max(end_date) OVER earlier - 1)::INT AS uncovered
    FROM current_affiliations
    WHERE end_date IS NULL OR end_date >= start_date
    WINDOW earlier AS (PARTITION BY member_id ORDER BY start_date, affiliation_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT affiliation_id, member_id,
       CASE WHEN n_earlier = 0 THEN 'first'
            WHEN n_endless > 0 OR uncovered < 0 THEN 'overlap'
            WHEN uncovered = 0 THEN 'contiguous'
            ELSE 'gap' END AS finding,
       if(finding = 'gap', uncovered, NULL) AS gap_days
FROM compared
UNION ALL
SELECT affiliation_id, member_id, 'inverted', NULL
FROM current_affiliations
WHERE end_date < start_date
