-- The faults of each run's stored cover valuations.
WITH ids AS (
    SELECT run_id FROM reserving_runs UNION SELECT run_id FROM cover_history UNION SELECT run_id FROM reserve_history
), faults(run_id, fault) AS (
    SELECT run_id, 'row' FROM cover_history
    UNION ALL SELECT run_id, 'registered' FROM reserving_runs
    UNION ALL SELECT run_id, 'null' FROM cover_history WHERE run_id IS NULL OR scenario IS NULL OR adc_limit IS NULL
    UNION ALL
    SELECT run_id, 'unknown' FROM cover_history
    WHERE booked_method NOT IN ('ChainLadder', 'ExpectedClaims', 'BornhuetterFerguson')
       OR scenario NOT IN ('Assumed stress', 'Breakeven')
    UNION ALL
    SELECT c.run_id, 'dangling' FROM cover_history c
    ANTI JOIN reserve_history r ON r.run_id = c.run_id AND r.portfolio_id = c.portfolio_id AND r.method = c.booked_method
    UNION ALL
    SELECT run_id, 'repeated' FROM cover_history GROUP BY run_id, portfolio_id, booked_method, scenario HAVING count(*) > 1
    UNION ALL
    SELECT r.run_id, 'missing' FROM reserve_history r
    LEFT JOIN cover_history c ON r.run_id = c.run_id AND r.portfolio_id = c.portfolio_id AND r.method = c.booked_method
        AND c.scenario IN ('Assumed stress', 'Breakeven')
    GROUP BY r.run_id, r.portfolio_id, r.method
    HAVING count(r.ultimate) = count(*) AND count(DISTINCT c.scenario) < 2
)
SELECT ids.run_id, count(*) FILTER (fault = 'registered') > 0 AS is_registered, count(*) FILTER (fault = 'row') AS cover_rows,
       count(*) FILTER (fault = 'null') AS null_rows, count(*) FILTER (fault = 'unknown') AS unknown_rows,
       count(*) FILTER (fault = 'dangling') AS dangling_rows, count(*) FILTER (fault = 'repeated') AS repeated_keys,
       count(*) FILTER (fault = 'missing') AS missing_covers,
       is_registered AND cover_rows > 0 AND count(*) FILTER (fault NOT IN ('row', 'registered')) = 0 AS passed
FROM ids LEFT JOIN faults ON faults.run_id IS NOT DISTINCT FROM ids.run_id
GROUP BY ids.run_id
