-- Paid plus each claim's last estimate at each year-end.
WITH standing AS (
    SELECT portfolio_id, rating_group, accident_year, dev_age_months, amount
    FROM cohort_year_ends
    JOIN valid_estimates USING (portfolio_id, rating_group, accident_year)
    WHERE transaction_date <= year_end
    QUALIFY row_number() OVER (PARTITION BY claim_id, year_end ORDER BY transaction_date DESC, transaction_id DESC) = 1
), cells AS (
    SELECT portfolio_id, rating_group, accident_year, dev_age_months,
           coalesce(any_value(cumulative_paid), 0)::DECIMAL(28, 2) AS cumulative_paid,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS case_reserves
    FROM cohort_year_ends
    LEFT JOIN paid_triangle USING (portfolio_id, rating_group, accident_year, dev_age_months)
    LEFT JOIN standing USING (portfolio_id, rating_group, accident_year, dev_age_months)
    GROUP BY portfolio_id, rating_group, accident_year, dev_age_months
)
SELECT *, (cumulative_paid + case_reserves)::DECIMAL(28, 2) AS incurred FROM cells
