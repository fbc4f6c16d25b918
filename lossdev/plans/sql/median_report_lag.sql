-- Median days from accident to report per raw group and, under a null group, per portfolio.
SELECT portfolio_id, rating_group, count(*) AS claim_count, median(report_date - accident_date)::DOUBLE AS median_lag_days
FROM distinct_headers
WHERE report_date IS NOT NULL AND rating_group IS NOT NULL
GROUP BY portfolio_id, rating_group
UNION ALL
SELECT portfolio_id, NULL, count(*), median(report_date - accident_date)::DOUBLE
FROM distinct_headers
WHERE report_date IS NOT NULL
GROUP BY portfolio_id
