-- Every registered run's figures per portfolio; a total with a null term is null.
SELECT run_id, portfolio_id, method, scenario, count(*) AS cohorts, count(*) - count(ultimate) AS unprojected_cohorts,
       sum(paid_to_date) AS paid_to_date, CASE WHEN count(ultimate) = count(*) THEN sum(ultimate) END AS ultimate,
       CASE WHEN count(reserve) = count(*) THEN sum(reserve) END AS reserve, trend_source, label, is_promoted
FROM recorded_results
JOIN reserving_runs USING (run_id)
GROUP BY run_id, portfolio_id, method, scenario, trend_source, label, is_promoted
