-- The payments of the valid ledger.
SELECT * FROM transaction_fact WHERE transaction_type = 'Payment'
