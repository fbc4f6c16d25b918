-- Premium and rates lined up and repaired, as exact decimals.
SELECT portfolio_id, rating_group, accident_year,
       coalesce(
           earned_premium_000::DECIMAL(28, 5),
           (lag(earned_premium_000::DECIMAL(28, 4)) OVER series + lead(earned_premium_000) OVER series) * 0.5
       ) AS earned_premium_000,
       earned_premium_000 IS NULL AS earned_premium_was_missing,
       CASE WHEN abs(rate_change) > 0.25 THEN rate_change * 0.01 ELSE rate_change END AS rate_change,
       coalesce(abs(rate_change) > 0.25, false) AS rate_change_was_corrected
FROM earned_premium
FULL JOIN rate_changes USING (portfolio_id, rating_group, accident_year)
WINDOW series AS (PARTITION BY portfolio_id, rating_group ORDER BY accident_year)
