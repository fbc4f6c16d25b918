-- The share of final cost paid at each age.
SELECT portfolio_id, rating_group, method, dev_age_months, count(*) AS cohorts,
       sum(cumulative_paid)::DECIMAL(28, 2) AS cumulative_paid, sum(own_ultimate) AS ultimate,
       sum(cumulative_paid)::DOUBLE / nullif(sum(own_ultimate), 0) AS paid_share
FROM (
    SELECT portfolio_id, rating_group, method, dev_age_months, c.accident_year, cumulative_paid,
           max(ultimate) FILTER (r.accident_year = c.accident_year) AS own_ultimate
    FROM paid_triangle c
    JOIN promoted_results r USING (portfolio_id, rating_group)
    WHERE scenario = 'Base' AND rating_group <> 'Unclassified'
    GROUP BY portfolio_id, rating_group, method, dev_age_months, c.accident_year, cumulative_paid
)
GROUP BY portfolio_id, rating_group, method, dev_age_months
