-- The valid ledger with each row's cohort.
SELECT transaction_id, claim_id, portfolio_id, rating_group, accident_year, transaction_date, transaction_type,
       amount_numeric AS amount
FROM flag_transactions
JOIN clean_headers USING (claim_id)
WHERE is_valid
