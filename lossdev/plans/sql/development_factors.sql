-- Age-to-age factors and their products to month 72.
WITH ages AS (
    SELECT DISTINCT portfolio_id, rating_group, unnest([12, 24, 36, 48, 60, 72]) AS dev_age_months FROM reserved_cells
), factors AS (
    SELECT portfolio_id, rating_group, dev_age_months, count(older)::INT AS year_count,
           sum(older)::DOUBLE / sum(younger)::DOUBLE AS ldf
    FROM ages
    LEFT JOIN cell_pairs USING (portfolio_id, rating_group, dev_age_months)
    GROUP BY portfolio_id, rating_group, dev_age_months
)
SELECT *, CASE WHEN count(ldf) OVER onwards = (72 - dev_age_months) // 12 THEN coalesce(product(ldf) OVER onwards, 1) END AS cdf
FROM factors
WINDOW onwards AS (PARTITION BY portfolio_id, rating_group ORDER BY dev_age_months DESC)
