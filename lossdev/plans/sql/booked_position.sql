-- The booked figures and their ratios at four grains.
WITH booked AS (
    SELECT * FROM promoted_results WHERE scenario = 'Base' AND method = 'BornhuetterFerguson'
), totals AS (
    SELECT portfolio_id, ['cohort', 'group', 'year', 'portfolio'][grouping(rating_group, accident_year) + 1] AS grain,
           rating_group, accident_year,
           (SELECT run_id FROM promoted_run) AS run_id, (SELECT label FROM promoted_run) AS run_label,
           sum(paid_to_date) FILTER (ultimate IS NOT NULL) AS paid, sum(ultimate) AS ultimate, sum(reserve) AS reserve,
           sum(1000 * earned_premium_000) AS earned_premium, sum(1000 * earned_premium_000 * expense_ratio) AS expense
    FROM (
        SELECT * FROM booked
        FULL JOIN (SELECT * FROM premium_rate_fact SEMI JOIN booked USING (portfolio_id))
            USING (portfolio_id, rating_group, accident_year)
        LEFT JOIN assumptions_by_group USING (portfolio_id, rating_group)
    )
    WHERE rating_group <> 'Unclassified'
    GROUP BY portfolio_id, CUBE (rating_group, accident_year)
)
SELECT *, ultimate / nullif(earned_premium, 0) AS loss_ratio, expense / nullif(earned_premium, 0) AS expense_ratio,
       (ultimate + expense) / nullif(earned_premium, 0) AS combined_ratio
FROM totals
