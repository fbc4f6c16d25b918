-- Each raw row that says the same as another, numbered among its copies.
SELECT claim_id, transaction_date, transaction_type, amount,
       row_number() OVER (entry ORDER BY transaction_id) AS copy_no, transaction_id
FROM claims_transactions
WINDOW entry AS (PARTITION BY claim_id, transaction_date, transaction_type, amount)
QUALIFY count(*) OVER entry > 1
