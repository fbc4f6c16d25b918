-- The headers as they stood at the end of 2023.
WITH activity AS (
    SELECT claim_id, count(*) AS transaction_count, max(transaction_date) AS last_transaction_date
    FROM claims_transactions
    WHERE transaction_date <= DATE '2023-12-31'
    GROUP BY claim_id
)
SELECT claim_id, portfolio_id, rating_group, accident_year, accident_date,
       CASE WHEN year(report_date) <= 2023 THEN report_date END AS report_date,
       CASE WHEN year(close_date) <= 2023 THEN close_date END AS close_date,
       CASE WHEN year(h.close_date) > 2023 THEN 'Open' ELSE status END AS status,
       coalesce(a.transaction_count, 0) AS transaction_count, last_transaction_date
FROM distinct_headers h
LEFT JOIN activity a USING (claim_id)
WHERE year(h.report_date) <= 2023 OR a.transaction_count > 0
