-- The covers that cannot be valued or have no breakeven.
WITH candidates AS (
    SELECT DISTINCT r.portfolio_id, r.method AS booked_method,
           CASE WHEN v.portfolio_id IS NULL THEN 'unprojected_cohorts'
                WHEN v.premium IS NULL THEN 'missing_cover_terms'
                WHEN v.inflation_shock IS NULL THEN 'no_breakeven' END AS reason
    FROM reserve_results r
    LEFT JOIN cover_valuation v ON v.portfolio_id = r.portfolio_id AND v.booked_method = r.method AND v.scenario = 'Breakeven'
)
SELECT * FROM candidates WHERE reason IS NOT NULL
