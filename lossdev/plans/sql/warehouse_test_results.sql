-- The failures of the thirty tests on the raw tables and the marts.
WITH identifiers AS (
    SELECT 'claims_header.claim_id' AS target, list(claim_id) AS ids FROM claims_header
    UNION ALL SELECT 'claims_transactions.transaction_id', list(transaction_id) FROM claims_transactions
    UNION ALL SELECT 'fct_claim.claim_id', list(claim_id) FROM claim_fact
    UNION ALL SELECT 'fct_claim_transactions.transaction_id', list(transaction_id) FROM transaction_fact
    UNION ALL SELECT 'claims_handlers.handler_id', list(handler_id) FROM claims_handlers
    UNION ALL SELECT 'claims_handlers.email', list(email) FROM claims_handlers
), occurrences AS (
    SELECT target, id, count(*) AS n FROM (SELECT target, unnest(ids) AS id FROM identifiers) GROUP BY target, id
), results AS (
    SELECT 'not_null' AS test_name, target, coalesce(sum(n) FILTER (id IS NULL), 0) AS failures
    FROM identifiers LEFT JOIN occurrences USING (target) GROUP BY target
    UNION ALL SELECT 'unique', target, count(id) FILTER (n > 1)
    FROM identifiers LEFT JOIN occurrences USING (target) GROUP BY target
    UNION ALL SELECT 'not_null', 'claims_transactions.claim_id', count(*) FROM claims_transactions WHERE claim_id IS NULL
    UNION ALL SELECT 'not_null', 'fct_premium_rate.earned_premium_000', count(*)
    FROM premium_rate_fact WHERE earned_premium_000 IS NULL
    UNION ALL SELECT 'unique', 'fct_triangle_cell.key', count(*) FROM (
        SELECT 1 FROM paid_triangle GROUP BY portfolio_id, rating_group, accident_year, dev_age_months HAVING count(*) > 1)
    UNION ALL SELECT 'unique', 'fct_premium_rate.key', count(*) FROM (
        SELECT 1 FROM premium_rate_fact GROUP BY portfolio_id, rating_group, accident_year HAVING count(*) > 1)
    UNION ALL SELECT 'unique', 'dim_accident_year.key', count(*) FROM (
        SELECT 1 FROM accident_year_dim GROUP BY portfolio_id, accident_year HAVING count(*) > 1)
    UNION ALL SELECT 'accepted_values', 'claims_header.status', count(*)
    FROM claims_header WHERE status NOT IN ('Open', 'Closed')
    UNION ALL SELECT 'accepted_values', 'claims_transactions.transaction_type', count(*)
    FROM claims_transactions WHERE transaction_type NOT IN ('Payment', 'CaseReserveEstimate')
    UNION ALL SELECT 'accepted_values', 'earned_premium.rating_group', count(*)
    FROM earned_premium WHERE rating_group NOT IN ('A', 'B', 'C')
    UNION ALL SELECT 'accepted_values', 'rate_changes.rating_group', count(*)
    FROM rate_changes WHERE rating_group NOT IN ('A', 'B', 'C')
    UNION ALL SELECT 'accepted_values', 'fct_claim.rating_group', count(*)
    FROM claim_fact WHERE rating_group NOT IN ('A', 'B', 'C', 'Unclassified')
    UNION ALL SELECT 'accepted_values', 'fct_triangle_cell.dev_age_months', count(*)
    FROM paid_triangle WHERE dev_age_months NOT IN (12, 24, 36, 48, 60, 72)
    UNION ALL SELECT 'accepted_range', 'fct_claim.cumulative_paid', count(*) FROM claim_fact WHERE cumulative_paid < 0
    UNION ALL SELECT 'accepted_range', 'fct_triangle_cell.cumulative_paid', count(*)
    FROM paid_triangle WHERE cumulative_paid < 0
    UNION ALL SELECT 'accepted_range', 'fct_premium_rate.earned_premium_000', count(*)
    FROM premium_rate_fact WHERE earned_premium_000 <= 0
    UNION ALL SELECT 'accepted_range', 'fct_premium_rate.rate_change', count(*)
    FROM premium_rate_fact WHERE abs(rate_change) > 0.25
    UNION ALL SELECT 'relationships', 'fct_claim.handler_id', count(handler_id)
    FROM claim_fact ANTI JOIN claims_handlers USING (handler_id)
    UNION ALL SELECT 'relationships', 'fct_claim_transactions.claim_id', count(claim_id)
    FROM transaction_fact ANTI JOIN claim_fact USING (claim_id)
    UNION ALL SELECT 'never_falls', 'fct_triangle_cell.cumulative_paid', count(*) FROM paid_triangle WHERE incremental_paid < 0
)
SELECT test_name, target, failures::BIGINT AS failures, failures = 0 AS passed FROM results
