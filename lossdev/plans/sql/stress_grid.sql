-- Each portfolio's reserve at every tail and shock.
WITH grid AS (
    SELECT portfolio_id, method, tail_pct, shock_pct::INT AS shock_pct,
           CASE WHEN count(unpaid * lag) = count(*) THEN sum(unpaid * pow(1 + shock_pct / 100, lag)) END AS reserve
    FROM scenario_projections
    JOIN range(11) AS shocks(shock_pct) ON variant = 'Assumed' AND scenario = 'Grid'
    GROUP BY portfolio_id, method, tail_pct, shock_pct
)
SELECT g.*, b.reserve AS base_reserve, g.reserve / nullif(b.reserve, 0) AS reserve_ratio
FROM grid g
JOIN portfolio_reserves b ON b.portfolio_id = g.portfolio_id AND b.method = g.method AND b.scenario = 'Base'
