-- What the stress adds to the promoted run's reserves.
SELECT portfolio_id, rating_group, method, count(*) AS cohorts, sum(b.reserve) AS base_reserve,
       sum(e.reserve) AS stressed_reserve, sum(e.reserve - b.reserve) AS uplift,
       sum(e.reserve - b.reserve) / nullif(sum(b.reserve), 0) AS uplift_ratio
FROM promoted_results b
JOIN promoted_results e USING (portfolio_id, rating_group, accident_year, method)
WHERE b.scenario = 'Base' AND e.scenario = 'Extension' AND b.reserve + e.reserve IS NOT NULL AND rating_group <> 'Unclassified'
GROUP BY portfolio_id, rating_group, method
