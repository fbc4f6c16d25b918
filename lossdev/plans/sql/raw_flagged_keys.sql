-- The keys that each ingestion check flags.
WITH headers AS (
    SELECT *, count(*) OVER (PARTITION BY claim_id) AS copies FROM claims_header
), ledger AS (
    SELECT t.*, h.claim_id IS NOT NULL AS has_header, h.report_date,
           count(*) OVER (PARTITION BY t.claim_id, transaction_date, transaction_type, amount_raw) AS copies
    FROM parse_amounts t
    LEFT JOIN distinct_headers h ON h.claim_id = t.claim_id
), offences AS (
    SELECT 'claims_header' AS table_name, claim_id AS record_key, unnest([
        CASE WHEN copies > 1 THEN 'claim_id_unique' END,
        CASE WHEN rating_group IS NULL THEN 'rating_group_not_null' END,
        CASE WHEN rating_group NOT IN ('A', 'B', 'C') THEN 'rating_group_valid_set' END,
        CASE WHEN report_date IS NULL THEN 'report_date_not_null' END,
        CASE WHEN status NOT IN ('Open', 'Closed') THEN 'status_valid_set' END]) AS check_name
    FROM headers
    UNION ALL
    SELECT 'earned_premium', portfolio_id || '-' || accident_year || '-' || rating_group,
           CASE WHEN earned_premium_000 IS NULL THEN 'earned_premium_not_null'
                WHEN earned_premium_000 <= 0 THEN 'earned_premium_positive' END
    FROM earned_premium
    UNION ALL
    SELECT 'rate_changes', portfolio_id || '-' || accident_year || '-' || rating_group,
           CASE WHEN abs(rate_change) > 0.25 THEN 'rate_change_plausible_band' END
    FROM rate_changes
    UNION ALL
    SELECT 'claims_transactions', transaction_id, unnest([
        CASE WHEN transaction_type NOT IN ('Payment', 'CaseReserveEstimate') THEN 'transaction_type_valid_set' END,
        CASE WHEN amount_raw IS NOT NULL AND amount_numeric IS NULL THEN 'amount_is_numeric' END,
        CASE WHEN NOT has_header THEN 'no_orphan_claim_id' END,
        CASE WHEN transaction_type = 'Payment' AND amount_numeric <= 0 THEN 'payment_amount_positive' END,
        CASE WHEN has_header AND (transaction_date > DATE '2025-12-31' OR transaction_date < report_date)
             THEN 'no_date_violations' END,
        CASE WHEN copies > 1 THEN 'no_duplicate_transactions' END])
    FROM ledger
    UNION ALL
    SELECT 'claims_transactions', transaction_id, 'payment_log_zscore_bounded' FROM payment_log_zscore WHERE is_outlier
)
SELECT check_name, table_name, record_key, count(*) AS row_count
FROM offences
WHERE check_name IS NOT NULL
GROUP BY check_name, table_name, record_key
