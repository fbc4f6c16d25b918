-- Every ledger row against the five exclusion rules.
WITH flags AS (
    SELECT t.*,
           row_number() OVER (
               PARTITION BY t.claim_id, transaction_date, transaction_type, amount_raw ORDER BY transaction_id
           )::INT AS dedup_rank,
           h.claim_id IS NULL AS is_orphan,
           amount_numeric IS NULL AS is_non_numeric,
           coalesce(amount_numeric <= 0 AND coalesce(transaction_type, 'Payment') = 'Payment', false)
               AS is_negative_or_zero_payment,
           coalesce(transaction_date > DATE '2025-12-31', true) OR coalesce(transaction_date < h.report_date, false)
               AS is_date_out_of_bounds
    FROM parse_amounts t
    LEFT JOIN clean_headers h ON h.claim_id = t.claim_id
)
SELECT *, dedup_rank > 1 AS is_duplicate,
       NOT (is_orphan OR is_non_numeric OR is_negative_or_zero_payment OR is_date_out_of_bounds OR dedup_rank > 1)
           AS is_valid
FROM flags
