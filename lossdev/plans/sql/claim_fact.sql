-- One row per claim with its money, age and handler.
WITH paid AS (
    SELECT claim_id, sum(amount) AS total, count(*) AS payments FROM valid_payments GROUP BY claim_id
), standing AS (
    SELECT claim_id, amount FROM valid_estimates
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY transaction_date DESC, transaction_id DESC) = 1
)
SELECT h.*, coalesce(total, 0)::DECIMAL(28, 2) AS cumulative_paid, coalesce(payments, 0) AS payment_count,
       coalesce(standing.amount, 0)::DECIMAL(18, 2) AS latest_case_reserve,
       (12 * (2025 - year(accident_date)) + 12 - month(accident_date))::INT AS dev_age_months_at_valuation, handler_id
FROM clean_headers h
LEFT JOIN paid USING (claim_id)
LEFT JOIN standing USING (claim_id)
LEFT JOIN assign_handlers USING (claim_id)
