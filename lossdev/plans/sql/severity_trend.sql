-- The yearly growth of each group's average claim cost.
SELECT portfolio_id, rating_group,
       (SELECT min(greatest_age) FROM experience_years y WHERE y.portfolio_id = g.portfolio_id) AS common_maturity,
       count(severity)::INT AS point_count,
       CASE WHEN count(severity) > 1 THEN exp(regr_slope(ln(severity), accident_year)) - 1 END AS estimated_trend
FROM (SELECT DISTINCT portfolio_id, rating_group FROM chain_ladder) g
LEFT JOIN severity_points USING (portfolio_id, rating_group)
GROUP BY portfolio_id, rating_group
