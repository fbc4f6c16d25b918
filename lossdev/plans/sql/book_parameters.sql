-- The book-wide assumptions as one row.
SELECT max(value) FILTER (parameter = 'loss_trend') AS loss_trend,
       max(value) FILTER (parameter = 'cred_full') AS cred_full,
       max(value) FILTER (parameter = 'cred_mature_years') AS cred_mature_years,
       max(value) FILTER (parameter = 'ext_tail_lag_years') AS ext_tail_lag_years,
       max(value) FILTER (parameter = 'ext_inflation_shock') AS ext_inflation_shock,
       max(value) FILTER (parameter = 'adc_attachment_pct') AS adc_attachment_pct,
       max(value) FILTER (parameter = 'adc_exhaustion_pct') AS adc_exhaustion_pct,
       max(value) FILTER (parameter = 'adc_rate_on_line') AS adc_rate_on_line
FROM assumptions_global
