-- Average paid per claim of each experience year at the portfolio's common maturity.
SELECT portfolio_id, rating_group, accident_year, dev_age_months, cumulative_paid::DOUBLE / count(*) AS severity
FROM reserved_cells c
SEMI JOIN experience_years USING (portfolio_id, accident_year)
JOIN clean_headers USING (portfolio_id, rating_group, accident_year)
WHERE dev_age_months = (SELECT min(greatest_age) FROM experience_years y WHERE y.portfolio_id = c.portfolio_id)
GROUP BY portfolio_id, rating_group, accident_year, dev_age_months, cumulative_paid
