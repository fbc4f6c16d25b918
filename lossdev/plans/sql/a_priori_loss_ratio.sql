-- Each group's experience blended with its plan.
WITH indications AS (
    SELECT portfolio_id, rating_group,
           CASE WHEN count(cdf * trend_factor * on_level_premium) = count(*)
                THEN sum(paid_to_date::DOUBLE * cdf * trend_factor) / nullif(sum(on_level_premium), 0) END
               AS experience_indication
    FROM reserving_context
    WHERE in_experience_period
    GROUP BY portfolio_id, rating_group
)
SELECT DISTINCT portfolio_id, rating_group, mature_claim_count, credibility_z, experience_indication, plan_loss_ratio,
       credibility_z * experience_indication + (1 - credibility_z) * plan_loss_ratio AS elr
FROM reserving_context
JOIN assumptions_by_group USING (portfolio_id, rating_group)
LEFT JOIN indications USING (portfolio_id, rating_group)
