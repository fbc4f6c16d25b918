-- The Gaussian kernel density of both durations, summed over every claim.
WITH measured AS (
    SELECT portfolio_id, rating_group, unnest(['time_to_settle_days', 'open_claim_age_days']) AS measure,
           unnest([time_to_settle_days, open_claim_age_days]) AS days
    FROM claim_durations
    WHERE rating_group <> 'Unclassified'
)
SELECT portfolio_id, rating_group, measure, at_days::INT AS at_days, count(*) AS claim_count,
       avg(exp(-pow((at_days - days) / 30, 2) / 2)) / (30 * sqrt(2 * pi())) AS density
FROM measured
JOIN range(0, 2191, 30) AS grid(at_days) ON days IS NOT NULL
GROUP BY portfolio_id, rating_group, measure, at_days
