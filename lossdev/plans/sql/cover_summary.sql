-- The promoted run's covers on the booked basis.
WITH stressed AS (
    SELECT run_id, portfolio_id, method, sum(reserve) AS stressed_reserve
    FROM promoted_results
    WHERE scenario = 'Extension' AND method = 'BornhuetterFerguson'
    GROUP BY run_id, portfolio_id, method
)
SELECT portfolio_id, booked_reserve, booked_reserve * adc_attachment_pct AS attachment, exhaustion,
       exhaustion - attachment AS adc_limit, adc_limit * adc_rate_on_line AS premium, stressed_reserve,
       CASE WHEN adc_limit IS NOT NULL THEN least(greatest(stressed_reserve - attachment, 0), adc_limit) END AS recovery,
       recovery - premium AS net_benefit, inflation_shock AS breakeven_inflation
FROM breakeven_shock
JOIN stressed USING (run_id, portfolio_id, method)
JOIN logged_parameters USING (run_id, portfolio_id)
