-- Claims and payments by group, maturity and calendar period.
WITH events AS (
    SELECT rating_group, accident_year, accident_date AS happened, NULL::DECIMAL(18, 2) AS amount FROM clean_headers
    UNION ALL
    SELECT rating_group, accident_year, transaction_date, amount FROM valid_payments
), dated AS (
    SELECT rating_group, accident_year <= 2020 AS is_mature, year(happened)::INT AS calendar_year,
           quarter(happened)::INT AS quarter_no, month(happened)::INT AS month_no, amount
    FROM events
    WHERE rating_group <> 'Unclassified'
)
SELECT rating_group, is_mature,
       CASE grouping(calendar_year, quarter_no, month_no) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END
           AS grain,
       calendar_year, quarter_no, month_no, count(*) - count(amount) AS claim_count, count(amount) AS payment_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS paid
FROM dated
GROUP BY rating_group, is_mature, ROLLUP (calendar_year, quarter_no, month_no)
