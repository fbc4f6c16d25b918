-- The three methods side by side.
WITH totals AS (
    SELECT portfolio_id, CASE grouping(rating_group, accident_year) WHEN 0 THEN 'cohort' WHEN 1 THEN 'group' ELSE 'portfolio' END AS grain,
           rating_group, accident_year,
           sum(ultimate) FILTER (method = 'ChainLadder') AS ultimate_cl,
           sum(ultimate) FILTER (method = 'ExpectedClaims') AS ultimate_ec,
           sum(ultimate) FILTER (method = 'BornhuetterFerguson') AS ultimate_bf,
           sum(reserve) FILTER (method = 'ChainLadder') AS reserve_cl,
           sum(reserve) FILTER (method = 'ExpectedClaims') AS reserve_ec,
           sum(reserve) FILTER (method = 'BornhuetterFerguson') AS reserve_bf
    FROM promoted_results
    WHERE scenario = 'Base' AND rating_group <> 'Unclassified'
    GROUP BY portfolio_id, ROLLUP (rating_group, accident_year)
)
SELECT *, greatest(ultimate_cl, ultimate_ec, ultimate_bf) - least(ultimate_cl, ultimate_ec, ultimate_bf) AS method_spread
FROM totals
