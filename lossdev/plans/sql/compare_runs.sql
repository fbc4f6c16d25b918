-- Each other run's reserves beside the promoted run's.
WITH others AS (
    SELECT * FROM recorded_results WHERE run_id <> (SELECT run_id FROM promoted_run)
), baseline AS (
    SELECT o.run_id, portfolio_id, method, scenario, rating_group, accident_year, p.reserve
    FROM (SELECT DISTINCT run_id, portfolio_id, method, scenario FROM others) o
    JOIN promoted_results p USING (portfolio_id, method, scenario)
)
SELECT run_id, portfolio_id, method, scenario, count(o.reserve - b.reserve) AS shared_cohorts,
       count(*) - count(o.reserve - b.reserve) AS unshared_cohorts,
       sum(o.reserve) FILTER (b.reserve IS NOT NULL) AS reserve,
       sum(b.reserve) FILTER (o.reserve IS NOT NULL) AS promoted_reserve,
       sum(o.reserve - b.reserve) AS reserve_change, max(abs(o.reserve - b.reserve)) AS largest_change
FROM others o
FULL JOIN baseline b USING (run_id, portfolio_id, method, scenario, rating_group, accident_year)
GROUP BY run_id, portfolio_id, method, scenario
