-- Each valid payment and estimate with the balances after it.
WITH balances AS (
    SELECT transaction_id, claim_id, portfolio_id, row_number() OVER so_far AS entry_no, transaction_date, transaction_type, amount,
           sum(CASE WHEN transaction_type = 'Payment' THEN amount ELSE 0 END) OVER so_far::DECIMAL(28, 2) AS paid_to_date,
           coalesce(last_value(CASE WHEN transaction_type <> 'Payment' THEN amount END IGNORE NULLS) OVER so_far, 0) AS case_reserve
    FROM transaction_fact
    WHERE transaction_type IN ('Payment', 'CaseReserveEstimate')
    WINDOW so_far AS (PARTITION BY claim_id ORDER BY transaction_date, transaction_id ROWS UNBOUNDED PRECEDING)
)
SELECT *, (paid_to_date + case_reserve)::DECIMAL(28, 2) AS incurred,
       (incurred - lag(incurred, 1, 0) OVER (PARTITION BY claim_id ORDER BY entry_no))::DECIMAL(28, 2) AS incurred_movement
FROM balances
