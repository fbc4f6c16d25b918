-- Recall and precision of the z-score at nine limits.
WITH audited AS (
    SELECT DISTINCT transaction_id, log_z, issue_type = 'decimal_point_error' AS is_error
    FROM payment_audits
    JOIN payment_log_zscore USING (transaction_id)
), counted AS (
    SELECT tenths::INT AS limit_tenths, count(transaction_id) AS audited_count,
           count(*) FILTER (is_error) AS true_count,
           count(*) FILTER (abs(log_z) > tenths / 10) AS flagged_count,
           count(*) FILTER (abs(log_z) > tenths / 10 AND is_error) AS true_positives
    FROM range(10, 51, 5) AS limits(tenths)
    LEFT JOIN audited ON true
    GROUP BY tenths
)
SELECT *, true_positives / nullif(true_count, 0) AS recall, true_positives / nullif(flagged_count, 0) AS "precision"
FROM counted
