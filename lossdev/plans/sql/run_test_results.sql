-- What is wrong with each recorded run.
WITH runs AS (
    SELECT run_id FROM reserving_runs UNION SELECT run_id FROM parameter_history UNION SELECT run_id FROM reserve_history
), counted AS (
    SELECT run_id, any_value(trend_source) AS trend_source, count(invocation_id) > 0 AS is_registered,
           count(method) AS result_rows,
           (SELECT count(*) FROM parameter_history p WHERE p.run_id = runs.run_id) AS parameter_rows,
           count(method) - count(ultimate) AS null_ultimates,
           count(*) FILTER (rating_group NOT IN ('A', 'B', 'C') OR scenario NOT IN ('Base', 'Extension')
                            OR method NOT IN ('ChainLadder', 'ExpectedClaims', 'BornhuetterFerguson')) AS unknown_values,
           coalesce(bool_or(is_promoted), false) AND (SELECT count(*) FROM reserving_runs WHERE is_promoted) > 1
               AS promotion_conflict
    FROM runs
    LEFT JOIN reserving_runs USING (run_id)
    LEFT JOIN reserve_history USING (run_id)
    GROUP BY runs.run_id
)
SELECT * EXCLUDE (trend_source),
       is_registered AND trend_source IN ('Assumed', 'Estimated') AND result_rows > 0 AND parameter_rows > 0
           AND null_ultimates = 0 AND unknown_values = 0 AND NOT promotion_conflict AS passed
FROM counted
