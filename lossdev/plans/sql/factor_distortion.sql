-- Age-to-age factors of the uncleaned triangle against those from valid payments.
SELECT portfolio_id, rating_group, a.dev_age_months AS age_from,
       sum(b.raw_paid)::DOUBLE / sum(a.raw_paid)::DOUBLE AS raw_ldf,
       (sum(b.clean_paid) FILTER (a.clean_paid IS NOT NULL))::DOUBLE
           / (sum(a.clean_paid) FILTER (b.clean_paid IS NOT NULL))::DOUBLE AS clean_ldf,
       raw_ldf / clean_ldf AS raw_over_clean
FROM triangle_distortion a
JOIN triangle_distortion b USING (portfolio_id, rating_group, accident_year)
WHERE b.dev_age_months = a.dev_age_months + 12
GROUP BY portfolio_id, rating_group, a.dev_age_months
