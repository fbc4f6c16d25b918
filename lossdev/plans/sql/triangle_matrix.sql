-- The paid triangle with ages as columns.
WITH lines AS (
    SELECT portfolio_id, rating_group, accident_year, 'incremental' AS measure, dev_age_months, incremental_paid AS paid
    FROM paid_triangle
    UNION ALL
    SELECT portfolio_id, rating_group, accident_year, 'cumulative', dev_age_months, cumulative_paid FROM paid_triangle
    UNION ALL
    SELECT portfolio_id, rating_group, NULL, 'incremental', dev_age_months, incremental_paid FROM paid_triangle
)
SELECT portfolio_id, rating_group, accident_year, measure,
       sum(paid) FILTER (dev_age_months = 12)::DECIMAL(28, 2) AS age_12,
       sum(paid) FILTER (dev_age_months = 24)::DECIMAL(28, 2) AS age_24,
       sum(paid) FILTER (dev_age_months = 36)::DECIMAL(28, 2) AS age_36,
       sum(paid) FILTER (dev_age_months = 48)::DECIMAL(28, 2) AS age_48,
       sum(paid) FILTER (dev_age_months = 60)::DECIMAL(28, 2) AS age_60,
       sum(paid) FILTER (dev_age_months = 72)::DECIMAL(28, 2) AS age_72,
       CASE WHEN measure = 'incremental' THEN sum(paid) END::DECIMAL(28, 2) AS row_total
FROM lines
WHERE rating_group <> 'Unclassified'
GROUP BY portfolio_id, rating_group, accident_year, measure
