-- What the methods need to know about each cohort.
WITH mature AS (
    SELECT portfolio_id, rating_group, count(*) AS claims
    FROM clean_headers
    JOIN experience_years USING (portfolio_id, accident_year)
    GROUP BY portfolio_id, rating_group
)
SELECT portfolio_id, rating_group, accident_year, latest_dev_age_months, paid_to_date, cdf, o.on_level_premium,
       pow(1 + (SELECT loss_trend FROM book_parameters), 2025 - accident_year) AS trend_factor,
       greatest_age IS NOT NULL AS in_experience_period, coalesce(claims, 0) AS mature_claim_count,
       (SELECT CASE WHEN cred_full > 0 THEN least(1, sqrt(coalesce(claims, 0) / cred_full)) END FROM book_parameters)
           AS credibility_z
FROM chain_ladder
LEFT JOIN on_level_premium o USING (portfolio_id, rating_group, accident_year)
LEFT JOIN experience_years USING (portfolio_id, accident_year)
LEFT JOIN mature USING (portfolio_id, rating_group)
