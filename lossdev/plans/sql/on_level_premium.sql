-- Premium at the rates of 2025, and the trend factor to 2025.
SELECT p.portfolio_id, p.rating_group, p.accident_year, 1000 * p.earned_premium_000 AS earned_premium,
       latest.cumulative_rate_index / nullif(p.cumulative_rate_index, 0) AS on_level_factor,
       1000 * p.earned_premium_000 * on_level_factor AS on_level_premium,
       pow(1 + (SELECT loss_trend FROM book_parameters), 2025 - p.accident_year) AS trend_factor
FROM premium_rate_fact p
LEFT JOIN premium_rate_fact latest
    ON latest.portfolio_id = p.portfolio_id AND latest.rating_group = p.rating_group AND latest.accident_year = 2025
