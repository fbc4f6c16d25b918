-- Base ultimates against the claims' true cost.
WITH truths AS (
    SELECT portfolio_id, rating_group, accident_year, sum(true_ultimate) AS truth FROM claim_outcomes GROUP BY ALL
), totals AS (
    SELECT portfolio_id, rating_group, method, count(*) AS cohorts, sum(ultimate) AS ultimate,
           coalesce(sum(truth), 0)::DECIMAL(28, 2) AS true_cost, sum(abs(ultimate - coalesce(truth, 0))) AS absolute_error
    FROM reserve_results
    LEFT JOIN truths USING (portfolio_id, rating_group, accident_year)
    WHERE scenario = 'Base' AND ultimate IS NOT NULL
    GROUP BY portfolio_id, rating_group, method
)
SELECT *, ultimate / nullif(true_cost, 0) AS bias_ratio, absolute_error / nullif(true_cost, 0) AS error_ratio FROM totals
