-- Claims reported, closed and open at each year-end.
WITH cells AS (
    SELECT portfolio_id, rating_group, accident_year, dev_age_months,
           count(*) FILTER (report_date <= year_end) AS reported_claims,
           count(*) FILTER (report_date <= year_end AND status = 'Closed' AND close_date <= year_end) AS closed_claims
    FROM cohort_year_ends
    JOIN clean_headers USING (portfolio_id, rating_group, accident_year)
    GROUP BY portfolio_id, rating_group, accident_year, dev_age_months
)
SELECT *, reported_claims - closed_claims AS open_claims, closed_claims / nullif(reported_claims, 0) AS closure_rate
FROM cells
