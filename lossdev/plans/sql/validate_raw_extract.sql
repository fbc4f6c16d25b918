-- The number of records that fail each ingestion check.
WITH catalogue AS (
    SELECT table_name, unnest(check_names) AS check_name
    FROM (VALUES
        ('claims_header', ['claim_id_unique', 'rating_group_not_null', 'rating_group_valid_set',
                           'report_date_not_null', 'status_valid_set']),
        ('earned_premium', ['earned_premium_not_null', 'earned_premium_positive']),
        ('rate_changes', ['rate_change_plausible_band']),
        ('claims_transactions', ['transaction_type_valid_set', 'amount_is_numeric', 'no_orphan_claim_id',
                                 'payment_amount_positive', 'no_date_violations', 'no_duplicate_transactions',
                                 'payment_log_zscore_bounded'])
    ) AS listed(table_name, check_names)
), counted AS (
    SELECT check_name, table_name,
           CASE WHEN check_name = 'no_duplicate_transactions' THEN (SELECT count(*) FROM duplicate_groups)
                ELSE coalesce(sum(row_count), 0) END::BIGINT AS unexpected_count
    FROM catalogue
    LEFT JOIN raw_flagged_keys USING (check_name, table_name)
    GROUP BY check_name, table_name
)
SELECT check_name, table_name, unexpected_count = 0 AS success, unexpected_count FROM counted
