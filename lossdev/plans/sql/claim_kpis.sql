-- Claim counts, costs and durations at three grains.
SELECT f.portfolio_id,
       CASE grouping(f.rating_group, accident_year) WHEN 0 THEN 'cohort' WHEN 1 THEN 'group' ELSE 'portfolio' END AS grain,
       f.rating_group, accident_year, count(*) AS claim_count, count(*) FILTER (f.status = 'Closed') AS closed_claim_count,
       count(*) FILTER (f.status = 'Closed') / count(*) AS closure_rate, sum(cumulative_paid)::DECIMAL(28, 2) AS paid,
       avg(cumulative_paid) AS average_severity, avg(time_to_settle_days) AS avg_time_to_settle_days,
       avg(open_claim_age_days) AS avg_open_claim_age_days
FROM claim_fact f
JOIN claim_durations USING (claim_id)
WHERE f.rating_group <> 'Unclassified'
GROUP BY f.portfolio_id, ROLLUP (f.rating_group, accident_year)
