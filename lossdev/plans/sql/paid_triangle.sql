-- Each cohort's payments up to each year-end, once it has any.
WITH cells AS (
    SELECT portfolio_id, rating_group, accident_year, dev_age_months, sum(amount)::DECIMAL(28, 2) AS cumulative_paid
    FROM cohort_year_ends
    JOIN valid_payments USING (portfolio_id, rating_group, accident_year)
    WHERE transaction_date <= year_end
    GROUP BY portfolio_id, rating_group, accident_year, dev_age_months
)
SELECT portfolio_id, rating_group, accident_year, dev_age_months,
       (cumulative_paid - lag(cumulative_paid, 1, 0) OVER (
           PARTITION BY portfolio_id, rating_group, accident_year ORDER BY dev_age_months
       ))::DECIMAL(28, 2) AS incremental_paid,
       cumulative_paid
FROM cells
