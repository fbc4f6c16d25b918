-- The uncleaned positive payments with their age on their own claim's clock.
WITH aged AS (
    SELECT portfolio_id, rating_group, accident_year, amount_numeric AS amount, is_valid,
           date_diff('month', accident_date, transaction_date) - (day(transaction_date) < day(accident_date))::INT AS months
    FROM flag_transactions
    JOIN distinct_headers USING (claim_id)
    WHERE transaction_type = 'Payment' AND amount_numeric > 0 AND transaction_date IS NOT NULL AND rating_group IS NOT NULL
)
SELECT *, ((greatest(months, 1) + 11) // 12 * 12)::INT AS dev_age_months FROM aged WHERE months <= 72
