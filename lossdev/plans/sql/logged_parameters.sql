-- The book-wide assumptions that each run logged for each portfolio.
SELECT run_id, portfolio_id,
       max(value) FILTER (parameter_name = 'loss_trend') AS loss_trend,
       max(value) FILTER (parameter_name = 'cred_full') AS cred_full,
       max(value) FILTER (parameter_name = 'cred_mature_years') AS cred_mature_years,
       max(value) FILTER (parameter_name = 'ext_tail_lag_years') AS ext_tail_lag_years,
       max(value) FILTER (parameter_name = 'ext_inflation_shock') AS ext_inflation_shock,
       max(value) FILTER (parameter_name = 'adc_attachment_pct') AS adc_attachment_pct,
       max(value) FILTER (parameter_name = 'adc_exhaustion_pct') AS adc_exhaustion_pct,
       max(value) FILTER (parameter_name = 'adc_rate_on_line') AS adc_rate_on_line
FROM parameter_history
WHERE rating_group IS NULL
GROUP BY run_id, portfolio_id
