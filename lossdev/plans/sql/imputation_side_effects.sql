-- The sound rows that each imputed report date shuts out.
SELECT h.claim_id, portfolio_id, rating_group, report_date, count(t.claim_id) AS lost_rows,
       coalesce(sum(amount_numeric) FILTER (transaction_type = 'Payment'), 0)::DECIMAL(28, 2) AS lost_paid,
       max(report_date - transaction_date)::INT AS max_days_early
FROM (SELECT * FROM clean_headers WHERE report_date_was_imputed) h
LEFT JOIN (
    SELECT * FROM flag_transactions
    WHERE transaction_date <= DATE '2025-12-31' AND NOT (is_non_numeric OR is_negative_or_zero_payment OR is_duplicate)
) t ON t.claim_id = h.claim_id AND t.transaction_date < h.report_date
GROUP BY h.claim_id, portfolio_id, rating_group, report_date
