-- Repaired premium and rates with the cumulative rate index.
SELECT * REPLACE (earned_premium_000::DOUBLE AS earned_premium_000, rate_change::DOUBLE AS rate_change),
       product(1 + rate_change::DOUBLE) OVER (PARTITION BY portfolio_id, rating_group ORDER BY accident_year)
           AS cumulative_rate_index
FROM repaired_premium
