-- Each payment against the estimate that stood before its day.
WITH daily AS (
    SELECT claim_id, transaction_date, arg_max(amount, transaction_id) AS reserve
    FROM valid_estimates
    GROUP BY claim_id, transaction_date
)
SELECT transaction_id, p.claim_id, p.transaction_date, amount, e.transaction_date AS prior_reserve_date,
       reserve AS prior_reserve, CASE WHEN reserve > 0 THEN amount::DOUBLE / reserve::DOUBLE END AS ratio,
       coalesce(amount > 3 * reserve::DECIMAL(28, 2), false) AS is_suspect
FROM valid_payments p
ASOF LEFT JOIN daily e ON e.claim_id = p.claim_id AND p.transaction_date > e.transaction_date
