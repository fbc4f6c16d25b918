-- Next year's payments as predicted at each past year-end, and as paid.
WITH past AS (
    SELECT *, (accident_year + dev_age_months // 12 - 1)::INT AS as_of_year FROM reserved_cells
), predicted AS (
    SELECT portfolio_id, rating_group, accident_year, as_of_year, dev_age_months, cumulative_paid AS paid_to_date,
           (SELECT sum(older)::DOUBLE / sum(younger)::DOUBLE FROM cell_pairs k
            WHERE (k.portfolio_id, k.rating_group, k.dev_age_months) = (c.portfolio_id, c.rating_group, c.dev_age_months)
              AND k.accident_year + k.dev_age_months // 12 <= c.as_of_year) AS ldf
    FROM past c
    WHERE as_of_year <= 2024
)
SELECT p.*, paid_to_date::DOUBLE * (ldf - 1) AS expected_paid, (older - younger)::DECIMAL(28, 2) AS actual_paid,
       (older - younger)::DOUBLE / nullif(expected_paid, 0) AS actual_over_expected
FROM predicted p
LEFT JOIN cell_pairs USING (portfolio_id, rating_group, accident_year, dev_age_months)
