-- Quartiles, mean and range of the time to settle.
SELECT portfolio_id, rating_group, count(*) AS claim_count, min(time_to_settle_days) AS min_days,
       quantile_cont(time_to_settle_days, 0.25) AS q1_days, quantile_cont(time_to_settle_days, 0.5) AS median_days,
       quantile_cont(time_to_settle_days, 0.75) AS q3_days, max(time_to_settle_days) AS max_days,
       avg(time_to_settle_days) AS mean_days
FROM claim_durations
WHERE rating_group <> 'Unclassified' AND time_to_settle_days IS NOT NULL
GROUP BY portfolio_id, rating_group
