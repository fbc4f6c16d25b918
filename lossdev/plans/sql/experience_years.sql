-- Each portfolio's oldest accident years with payments, and the greatest age in each.
SELECT portfolio_id, accident_year, max(latest_dev_age_months) AS greatest_age
FROM chain_ladder
GROUP BY portfolio_id, accident_year
QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY accident_year)
    <= (SELECT floor(cred_mature_years) FROM book_parameters)
