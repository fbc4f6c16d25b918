-- The severity trend with each claim capped at its group's 99th percentile.
WITH paid_in_time AS (
    SELECT claim_id, sum(amount) AS total
    FROM valid_payments
    JOIN severity_points USING (portfolio_id, rating_group, accident_year)
    WHERE year(transaction_date) < accident_year + dev_age_months // 12
    GROUP BY claim_id
), claim_paid AS (
    SELECT portfolio_id, rating_group, accident_year, coalesce(total, 0) AS paid
    FROM clean_headers
    SEMI JOIN severity_points USING (portfolio_id, rating_group, accident_year)
    LEFT JOIN paid_in_time USING (claim_id)
), caps AS (
    SELECT portfolio_id, rating_group, list_sort(list(paid))[(99 * count(*) + 99) // 100] AS cap_amount
    FROM claim_paid
    GROUP BY portfolio_id, rating_group
), years AS (
    SELECT portfolio_id, rating_group, accident_year, cap_amount, count(*) FILTER (paid > cap_amount) AS capped,
           nullif(avg(least(paid, cap_amount)), 0) AS severity
    FROM claim_paid
    JOIN caps USING (portfolio_id, rating_group)
    GROUP BY portfolio_id, rating_group, accident_year, cap_amount
)
SELECT portfolio_id, rating_group, cap_amount::DECIMAL(28, 2) AS cap_amount, coalesce(sum(capped), 0)::BIGINT AS capped_claims,
       estimated_trend,
       CASE WHEN count(severity) > 1 THEN exp(regr_slope(ln(severity), accident_year)) - 1 END AS trimmed_trend
FROM severity_trend
LEFT JOIN years USING (portfolio_id, rating_group)
GROUP BY portfolio_id, rating_group, cap_amount, estimated_trend
