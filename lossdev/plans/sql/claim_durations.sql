-- Days to settle for closed claims, and age for open ones.
SELECT claim_id, portfolio_id, rating_group, status,
       CASE WHEN status = 'Closed' THEN close_date - report_date END::INT AS time_to_settle_days,
       CASE WHEN status = 'Open' THEN DATE '2025-12-31' - report_date END::INT AS open_claim_age_days
FROM clean_headers
