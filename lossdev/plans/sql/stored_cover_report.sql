-- The promoted run's stored covers.
WITH known AS (
    SELECT DISTINCT * FROM cover_history SEMI JOIN promoted_run USING (run_id)
    WHERE booked_method IN ('ChainLadder', 'ExpectedClaims', 'BornhuetterFerguson') AND scenario IN ('Assumed stress', 'Breakeven')
), sole AS (
    SELECT * FROM known QUALIFY count(*) OVER (PARTITION BY portfolio_id, booked_method, scenario) = 1
)
SELECT portfolio_id, booked_method, s.booked_reserve, s.attachment, s.exhaustion, s.adc_limit, s.premium, s.stressed_reserve,
       s.recovery, s.net_benefit, s.inflation_shock AS assumed_shock, b.inflation_shock AS breakeven_inflation,
       b.inflation_shock - s.inflation_shock AS shock_headroom,
       CASE WHEN s.stressed_reserve IS NULL OR s.attachment IS NULL OR s.exhaustion IS NULL THEN NULL
            WHEN s.stressed_reserve >= s.exhaustion THEN 'exhausted'
            WHEN s.stressed_reserve > s.attachment THEN 'inside' ELSE 'below' END AS stress_position
FROM (SELECT DISTINCT portfolio_id, booked_method FROM known)
LEFT JOIN (FROM sole WHERE scenario = 'Assumed stress') s USING (portfolio_id, booked_method)
LEFT JOIN (FROM sole WHERE scenario = 'Breakeven') b USING (portfolio_id, booked_method)
