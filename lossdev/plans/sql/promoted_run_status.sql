-- The promoted run, and its portfolios in each history table.
WITH stored AS (
    SELECT run_id, portfolio_id, 'result' AS kind FROM reserve_history
    UNION SELECT run_id, portfolio_id, 'parameter' FROM parameter_history
    UNION SELECT run_id, portfolio_id, 'cover' FROM cover_history
), own AS (
    SELECT * FROM stored SEMI JOIN promoted_run USING (run_id)
)
SELECT run_id, invocation_id, trend_source, run_timestamp, label,
       (SELECT count(*) FROM reserving_runs WHERE is_promoted) AS promoted_runs,
       (SELECT count(*) FROM own WHERE kind = 'result') AS result_portfolios,
       (SELECT count(*) FROM own WHERE kind = 'parameter') AS parameter_portfolios,
       (SELECT count(*) FROM own WHERE kind = 'cover') AS cover_portfolios,
       (SELECT count(*) FROM (SELECT 1 FROM own GROUP BY portfolio_id HAVING count(*) < 3)) AS incomplete_portfolios
FROM promoted_run
