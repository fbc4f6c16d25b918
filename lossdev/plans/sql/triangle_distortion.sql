-- The uncleaned triangle against the one from valid payments.
WITH clean AS (
    SELECT portfolio_id, rating_group, accident_year, dev_age_months,
           sum(sum(amount)) OVER (PARTITION BY portfolio_id, rating_group, accident_year ORDER BY dev_age_months)::DECIMAL(28, 2)
               AS clean_paid
    FROM claim_clock_payments
    WHERE is_valid
    GROUP BY portfolio_id, rating_group, accident_year, dev_age_months
)
SELECT portfolio_id, rating_group, accident_year, dev_age_months, cumulative_paid AS raw_paid, clean_paid,
       (cumulative_paid - clean_paid)::DECIMAL(28, 2) AS difference,
       100 * (cumulative_paid - clean_paid)::DOUBLE / clean_paid::DOUBLE AS difference_pct
FROM claim_clock_triangle
LEFT JOIN clean USING (portfolio_id, rating_group, accident_year, dev_age_months)
