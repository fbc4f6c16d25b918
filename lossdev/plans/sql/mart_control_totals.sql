-- Rows, portfolios and money paid in each mart.
SELECT 'fct_claim' AS table_name, count(*) AS row_count, count(DISTINCT portfolio_id) AS portfolio_count,
       coalesce(sum(cumulative_paid), 0)::DECIMAL(28, 2) AS paid_total
FROM claim_fact
UNION ALL
SELECT 'fct_claim_transactions', count(*), count(DISTINCT portfolio_id),
       coalesce(sum(amount) FILTER (transaction_type = 'Payment'), 0)::DECIMAL(28, 2)
FROM transaction_fact
UNION ALL
SELECT 'fct_triangle_cell', count(*), count(DISTINCT portfolio_id), coalesce(sum(incremental_paid), 0)::DECIMAL(28, 2)
FROM paid_triangle
UNION ALL
SELECT 'fct_premium_rate', count(*), count(DISTINCT portfolio_id), NULL FROM premium_rate_fact
UNION ALL
SELECT 'fct_data_quality_exceptions', count(*), NULL, NULL FROM exception_log
UNION ALL
SELECT 'dim_accident_year', count(*), count(DISTINCT portfolio_id), NULL FROM accident_year_dim
