-- Each cohort's latest cell times its factor to month 72.
SELECT portfolio_id, rating_group, accident_year, dev_age_months AS latest_dev_age_months, cumulative_paid AS paid_to_date,
       cdf, cumulative_paid::DOUBLE * cdf AS ultimate, cumulative_paid::DOUBLE * cdf - cumulative_paid::DOUBLE AS reserve
FROM reserved_cells
JOIN development_factors USING (portfolio_id, rating_group, dev_age_months)
QUALIFY dev_age_months = max(dev_age_months) OVER (PARTITION BY portfolio_id, rating_group, accident_year)
