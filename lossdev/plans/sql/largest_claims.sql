-- Each portfolio's ten costliest claims.
SELECT portfolio_id,
       row_number() OVER (PARTITION BY portfolio_id ORDER BY cumulative_paid + latest_case_reserve DESC, claim_id)::INT AS size_rank,
       claim_id, rating_group, accident_year, cumulative_paid, latest_case_reserve,
       (cumulative_paid + latest_case_reserve)::DECIMAL(28, 2) AS incurred,
       cumulative_paid::DOUBLE / nullif(sum(cumulative_paid) OVER (PARTITION BY portfolio_id, rating_group, accident_year), 0)::DOUBLE
           AS cohort_paid_share
FROM claim_fact
QUALIFY size_rank <= 10
