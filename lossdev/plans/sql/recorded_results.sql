-- Every run's figures with their reserves.
SELECT run_id, portfolio_id, rating_group, accident_year, method, scenario, paid_to_date, ultimate,
       ultimate - paid_to_date AS reserve
FROM reserve_history
