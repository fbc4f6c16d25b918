-- Each positive payment's distance from its peers, in standard deviations of the logarithm.
WITH scored AS (
    SELECT transaction_id, claim_id, portfolio_id, rating_group, amount_numeric,
           CASE WHEN min(amount_numeric) OVER peers < max(amount_numeric) OVER peers THEN
               (ln(amount_numeric) - avg(ln(amount_numeric)) OVER peers)
               / nullif(stddev_samp(ln(amount_numeric)) OVER peers, 0)
           END AS log_z
    FROM parse_amounts
    JOIN distinct_headers USING (claim_id)
    WHERE transaction_type = 'Payment' AND amount_numeric > 0
    WINDOW peers AS (PARTITION BY portfolio_id, rating_group)
)
SELECT *, coalesce(abs(log_z) > 4, false) AS is_outlier FROM scored
