WITH periods AS (
    SELECT * FROM current_memberships WHERE member_id IS NOT NULL AND end_date >= start_date
), years AS (
    SELECT member_id, first_day,
           unnest(range(1, (DATE '2025-03-03' - first_day) // 365 + 1))::INT AS years_on
    FROM (SELECT member_id, min(start_date) AS first_day FROM periods GROUP BY member_id)
), checks AS (
    SELECT *, EXISTS (
        SELECT 1 FROM periods
        WHERE periods.member_id = years.member_id
          AND first_day + 365 * years_on + 30 BETWEEN start_date AND end_date
    ) AS retained
    FROM years
    WHERE first_day + 365 * years_on + 30 <= DATE '2025-03-03'
)
SELECT date_trunc('month', first_day)::DATE AS cohort_month, years_on, count(*) AS n_observed,
       count(*) FILTER (retained) AS n_retained, n_retained / n_observed AS retention
FROM checks
GROUP BY cohort_month, years_on
