-- Open claims by months since they were reported.
SELECT portfolio_id, rating_group, count(*) FILTER (status = 'Open') AS open_claims,
       count(*) FILTER (months <= 3) AS open_0_3, count(*) FILTER (months > 3 AND months <= 6) AS open_3_6,
       count(*) FILTER (months > 6 AND months <= 12) AS open_6_12, count(*) FILTER (months > 12) AS open_12_plus
FROM (SELECT *, CASE WHEN status = 'Open' THEN date_diff('month', report_date, DATE '2025-12-31') END AS months FROM clean_headers)
WHERE rating_group <> 'Unclassified'
GROUP BY portfolio_id, rating_group
