-- Ultimates, reserves and ratios by method and scenario.
SELECT portfolio_id, rating_group, accident_year, method, scenario, paid_to_date, paid + reserve AS ultimate, reserve,
       (paid + reserve) / nullif(1000 * earned_premium_000, 0) AS loss_ratio, expense_ratio,
       (paid + reserve) / nullif(1000 * earned_premium_000, 0) + expense_ratio AS combined_ratio
FROM standard_projections
LEFT JOIN premium_rate_fact USING (portfolio_id, rating_group, accident_year)
