-- One repaired header per claim.
SELECT h.claim_id, h.portfolio_id,
       coalesce(h.rating_group, 'Unclassified') AS rating_group,
       h.rating_group IS NULL AS rating_group_was_missing,
       h.accident_year, h.accident_date,
       coalesce(h.report_date, h.accident_date + round_even(coalesce(g.median_lag_days, p.median_lag_days), 0)::INT)
           AS report_date,
       h.report_date IS NULL AS report_date_was_imputed,
       h.close_date, h.status
FROM distinct_headers h
LEFT JOIN median_report_lag g ON g.portfolio_id = h.portfolio_id AND g.rating_group = h.rating_group
LEFT JOIN (SELECT * FROM median_report_lag WHERE rating_group IS NULL) p ON p.portfolio_id = h.portfolio_id
