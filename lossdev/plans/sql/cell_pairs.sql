-- Each reserved cell that has one twelve months older, with both amounts.
SELECT portfolio_id, rating_group, accident_year, a.dev_age_months, a.cumulative_paid AS younger, b.cumulative_paid AS older
FROM reserved_cells a
JOIN reserved_cells b USING (portfolio_id, rating_group, accident_year)
WHERE b.dev_age_months = a.dev_age_months + 12
