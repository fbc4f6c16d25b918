-- Every cohort by each method, for each trend variant and each scenario: the two standard ones and the grid's tails.
WITH variants AS (
    SELECT *, unnest(['Assumed', 'Override', 'Estimated']) AS variant, unnest([loss_trend, 0.06, estimated_trend]) AS trend
    FROM reserving_context
    JOIN assumptions_by_group USING (portfolio_id, rating_group)
    JOIN severity_trend USING (portfolio_id, rating_group)
    JOIN book_parameters ON true
), scenarios AS (
    SELECT *, pow(1 + trend, 2025 - accident_year) AS tf, paid_to_date::DOUBLE AS paid,
           cdf * CASE scenario WHEN 'Extension' THEN ext_tail_factor ELSE 1 + tail_pct / 100 END AS c,
           CASE scenario WHEN 'Base' THEN 0 ELSE ext_inflation_shock END AS shock,
           (72 - latest_dev_age_months) / 12 + CASE scenario WHEN 'Base' THEN 0 ELSE ext_tail_lag_years END AS lag
    FROM variants
    JOIN (VALUES ('Base', 0), ('Extension', NULL), ('Grid', 0), ('Grid', 1), ('Grid', 2), ('Grid', 5), ('Grid', 10), ('Grid', 20))
        AS choices(scenario, tail_pct) ON true
), indicated AS (
    SELECT *, CASE WHEN count(*) FILTER (in_experience_period AND c * tf * on_level_premium IS NULL) OVER same = 0 THEN
                  sum(paid * c * tf) FILTER (in_experience_period) OVER same
                  / nullif(sum(on_level_premium) FILTER (in_experience_period) OVER same, 0)
              END AS indication
    FROM scenarios
    WINDOW same AS (PARTITION BY portfolio_id, rating_group, variant, scenario, tail_pct)
), expected AS (
    SELECT *, on_level_premium * (credibility_z * indication + (1 - credibility_z) * plan_loss_ratio) / nullif(tf, 0) AS ec
    FROM indicated
), methods AS (
    SELECT *, unnest(['ChainLadder', 'ExpectedClaims', 'BornhuetterFerguson']) AS method,
           unnest([paid * c, ec, paid + ec * (1 - 1 / nullif(c, 0))]) AS x
    FROM expected
)
SELECT *, CASE WHEN x < paid THEN 0 ELSE x - paid END AS unpaid,
       CASE WHEN x < paid THEN 0 ELSE x - paid END * pow(1 + shock, lag) AS reserve
FROM methods
