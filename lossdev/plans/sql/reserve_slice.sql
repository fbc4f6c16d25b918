-- Stored reserves of the whole book by run, group, maturity and age.
WITH described AS (
    SELECT *, accident_year <= 2020 AS is_mature, least(12 * (2026 - accident_year), 72)::INT AS dev_age_months,
           ultimate - paid_to_date AS unpaid
    FROM reserve_history JOIN reserving_runs USING (run_id)
    WHERE rating_group <> 'Unclassified'
), totals AS (
    SELECT run_id, method, scenario,
           CASE grouping(rating_group, is_mature) WHEN 0 THEN 'age' WHEN 1 THEN 'group' WHEN 2 THEN 'maturity' ELSE 'all' END AS grain,
           rating_group, is_mature, dev_age_months, label AS run_label, trend_source, is_promoted, count(*) AS cohorts,
           count(*) - count(unpaid) AS unprojected_cohorts, sum(paid_to_date) FILTER (unpaid IS NOT NULL) AS paid,
           sum(ultimate) AS ultimate, sum(unpaid) AS reserve
    FROM described
    GROUP BY run_id, method, scenario, label, trend_source, is_promoted,
             GROUPING SETS ((rating_group, is_mature, dev_age_months), (rating_group), (is_mature), ())
)
SELECT t.*, t.reserve / nullif(whole.reserve, 0) AS reserve_share
FROM totals t JOIN totals whole USING (run_id, method, scenario)
WHERE whole.grain = 'all'
