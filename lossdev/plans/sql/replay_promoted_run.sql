-- The promoted run's base reserves as recorded, as its assumptions give them today, and as today's do.
WITH logged AS (
    SELECT * FROM logged_parameters SEMI JOIN promoted_run USING (run_id)
), logged_by_group AS (
    SELECT portfolio_id, rating_group, max(value) FILTER (parameter_name = 'plan_loss_ratio') AS plan,
           max(value) FILTER (parameter_name = 'estimated_loss_trend') AS estimate
    FROM parameter_history SEMI JOIN promoted_run USING (run_id)
    GROUP BY portfolio_id, rating_group
), years AS (
    SELECT portfolio_id, accident_year, true AS is_experience
    FROM (SELECT DISTINCT portfolio_id, accident_year FROM chain_ladder)
    JOIN logged USING (portfolio_id)
    QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY accident_year) <= floor(cred_mature_years)
), mature AS (
    SELECT portfolio_id, rating_group, count(*) AS claims
    FROM clean_headers JOIN years USING (portfolio_id, accident_year)
    GROUP BY portfolio_id, rating_group
), cohorts AS (
    SELECT portfolio_id, rating_group, paid_to_date::DOUBLE AS paid, cdf, on_level_premium, is_experience, plan,
           pow(1 + CASE (SELECT trend_source FROM promoted_run) WHEN 'Estimated' THEN estimate ELSE loss_trend END,
               2025 - accident_year) AS tf,
           CASE WHEN cred_full > 0 THEN least(1, sqrt(coalesce(claims, 0) / cred_full)) END AS z
    FROM reserving_context
    LEFT JOIN logged USING (portfolio_id)
    LEFT JOIN logged_by_group USING (portfolio_id, rating_group)
    LEFT JOIN years USING (portfolio_id, accident_year)
    LEFT JOIN mature USING (portfolio_id, rating_group)
), expected AS (
    SELECT *, on_level_premium / nullif(tf, 0) * ((1 - z) * plan + z *
        CASE WHEN count(*) FILTER (is_experience AND cdf * tf * on_level_premium IS NULL) OVER same = 0 THEN
            sum(paid * cdf * tf) FILTER (is_experience) OVER same
            / nullif(sum(on_level_premium) FILTER (is_experience) OVER same, 0) END) AS ec
    FROM cohorts
    WINDOW same AS (PARTITION BY portfolio_id, rating_group)
), replayed AS (
    SELECT portfolio_id, method, CASE WHEN count(unpaid) = count(*) THEN sum(greatest(unpaid, 0)) END AS replayed_reserve
    FROM (
        SELECT portfolio_id, unnest(['ChainLadder', 'ExpectedClaims', 'BornhuetterFerguson']) AS method,
               unnest([paid * cdf - paid, ec - paid, ec * (1 - 1 / cdf)]) AS unpaid
        FROM expected
    )
    GROUP BY portfolio_id, method
), recorded AS (
    SELECT portfolio_id, method, scenario, CASE WHEN count(reserve) = count(*) THEN sum(reserve) END AS recorded_reserve
    FROM promoted_results
    WHERE scenario = 'Base'
    GROUP BY portfolio_id, method, scenario
)
SELECT portfolio_id, method, recorded_reserve, replayed_reserve, reserve AS current_reserve,
       replayed_reserve / nullif(recorded_reserve, 0) AS data_effect, reserve / nullif(replayed_reserve, 0) AS assumption_effect
FROM recorded
LEFT JOIN replayed USING (portfolio_id, method)
LEFT JOIN portfolio_reserves USING (portfolio_id, method, scenario)
