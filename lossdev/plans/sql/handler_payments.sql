-- Payments by the handler of their claim and by calendar period.
WITH dated AS (
    SELECT p.portfolio_id, p.rating_group, a.handler_id, h.name AS handler_name, year(transaction_date)::INT AS calendar_year,
           quarter(transaction_date)::INT AS quarter_no, month(transaction_date)::INT AS month_no, p.claim_id, amount
    FROM valid_payments p
    LEFT JOIN assign_handlers a ON a.claim_id = p.claim_id
    LEFT JOIN claims_handlers h ON h.handler_id = a.handler_id
    WHERE p.rating_group <> 'Unclassified'
)
SELECT portfolio_id, rating_group, handler_id,
       CASE grouping(calendar_year, quarter_no, month_no) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END
           AS grain,
       calendar_year, quarter_no, month_no, handler_name, count(*) AS payment_count, count(DISTINCT claim_id) AS claims_paid,
       sum(amount)::DECIMAL(28, 2) AS paid
FROM dated
GROUP BY portfolio_id, rating_group, handler_id, handler_name, ROLLUP (calendar_year, quarter_no, month_no)
