WITH weighed AS (
    SELECT sport_type_id, month_no, month_no NOT BETWEEN 4 AND 10 AS is_winter,
           if(popularity_weight > 0 AND isfinite(popularity_weight), popularity_weight, 1)
           * CASE season_peak WHEN 'winter' THEN if(is_winter, 3.2, 0.55)
                              WHEN 'summer' THEN if(month_no BETWEEN 5 AND 9, 3.0, 0.65)
                              ELSE 1.15 END
           * if(is_winter AND is_outdoor AND season_peak IS DISTINCT FROM 'winter', 0.8, 1)
               AS weight
    FROM (SELECT *, unnest(range(1, 13))::INT AS month_no FROM current_sport_types)
)
SELECT sport_type_id, month_no, weight,
       weight / sum(weight) OVER (PARTITION BY month_no) AS expected_share,
       (SELECT count(*) FROM current_competitions AS c
        WHERE c.sport_type_id = weighed.sport_type_id AND month(start_date) = month_no)
           AS n_competitions
FROM weighed
