-- Everything that the cleaning excluded or repaired.
SELECT 'claims_transactions' AS source_table, transaction_id AS record_key, rule_name,
       'excluded, ' || CASE rule_name
           WHEN 'orphan_claim_id' THEN 'claim_id=' || claim_id || ' not found in claims_header'
           WHEN 'non_numeric_amount' THEN 'amount_raw=' || coalesce(amount_raw, 'null') || ' is not numeric'
           WHEN 'negative_or_zero_payment' THEN 'non-positive payment amount_raw=' || amount_raw
           WHEN 'date_out_of_bounds' THEN 'transaction_date=' || transaction_date || ' is out of bounds'
           ELSE 'duplicate of claim_id=' || claim_id || ', transaction_date=' || transaction_date
                || ', transaction_type=' || transaction_type || ', amount_raw=' || amount_raw
       END AS detail
FROM quarantine_transactions
UNION ALL
SELECT 'claims_header', claim_id, 'rating_group_missing', 'relabelled Unclassified'
FROM clean_headers WHERE rating_group_was_missing
UNION ALL
SELECT 'claims_header', claim_id, 'report_date_imputed', 'imputed report_date=' || report_date
FROM clean_headers WHERE report_date_was_imputed
UNION ALL
SELECT 'premium_rate', portfolio_id || '-' || accident_year || '-' || rating_group, 'earned_premium_missing',
       'interpolated earned_premium_000=' || earned_premium_000::DECIMAL(28, 1)
FROM repaired_premium WHERE earned_premium_was_missing
UNION ALL
SELECT 'premium_rate', portfolio_id || '-' || accident_year || '-' || rating_group, 'rate_change_magnitude_corrected',
       'corrected rate_change=' || rate_change::DECIMAL(18, 6)
FROM repaired_premium WHERE rate_change_was_corrected
