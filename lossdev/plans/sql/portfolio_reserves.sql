-- The reserve results per portfolio; a total with a null term is null.
SELECT portfolio_id, method, scenario, count(*) AS cohorts, count(*) - count(ultimate) AS unprojected_cohorts,
       sum(paid_to_date)::DECIMAL(28, 2) AS paid_to_date,
       CASE WHEN count(ultimate) = count(*) THEN sum(ultimate) END AS ultimate,
       CASE WHEN count(reserve) = count(*) THEN sum(reserve) END AS reserve
FROM reserve_results
GROUP BY portfolio_id, method, scenario
