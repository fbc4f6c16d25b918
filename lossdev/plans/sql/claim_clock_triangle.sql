-- The uncleaned triangle on each claim's own clock.
SELECT portfolio_id, rating_group, accident_year, dev_age_months, sum(amount)::DECIMAL(28, 2) AS incremental_paid,
       sum(sum(amount)) OVER (PARTITION BY portfolio_id, rating_group, accident_year ORDER BY dev_age_months)::DECIMAL(28, 2)
           AS cumulative_paid
FROM claim_clock_payments
GROUP BY portfolio_id, rating_group, accident_year, dev_age_months
