-- Each cohort's growth beside its group's and the whole book's.
SELECT portfolio_id, rating_group, accident_year, dev_age_months AS age_from, older::DOUBLE / younger::DOUBLE AS link_ratio,
       (sum(older) OVER pooled)::DOUBLE / (sum(younger) OVER pooled)::DOUBLE AS pooled_ldf,
       (sum(older) OVER book)::DOUBLE / (sum(younger) OVER book)::DOUBLE AS benchmark_ldf
FROM cell_pairs
WINDOW pooled AS (PARTITION BY portfolio_id, rating_group, dev_age_months), book AS (PARTITION BY rating_group, dev_age_months)
