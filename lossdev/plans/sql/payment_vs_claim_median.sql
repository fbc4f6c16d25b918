-- Each payment against the median of its claim's payments.
WITH medians AS (
    SELECT claim_id, count(*) AS payment_count, median(amount::DECIMAL(28, 3)) AS middle
    FROM valid_payments
    GROUP BY claim_id
)
SELECT transaction_id, claim_id, amount, payment_count, middle::DOUBLE AS claim_median,
       amount::DOUBLE / middle::DOUBLE AS ratio,
       amount >= 5 * middle OR 5 * amount::DECIMAL(28, 2) <= middle AS is_suspect
FROM valid_payments
JOIN medians USING (claim_id)
