-- The extra inflation that uses up each recorded cover.
WITH RECURSIVE covers AS (
    SELECT run_id, portfolio_id, method, sum(ultimate - paid_to_date) FILTER (scenario = 'Base') AS booked_reserve,
           booked_reserve * adc_exhaustion_pct AS exhaustion, 1 + ext_inflation_shock AS logged,
           list({'reserve': ultimate - paid_to_date, 'lag': greatest(accident_year - 2020, 0) + ext_tail_lag_years})
               FILTER (scenario = 'Extension') AS parts
    FROM reserve_history
    JOIN logged_parameters USING (run_id, portfolio_id)
    WHERE ext_inflation_shock > -1 AND ext_tail_lag_years + adc_exhaustion_pct IS NOT NULL
    GROUP BY run_id, portfolio_id, method, adc_exhaustion_pct, ext_inflation_shock
    HAVING count(ultimate) = count(*) AND bool_or(scenario = 'Base') AND bool_or(scenario = 'Extension')
), search AS (
    SELECT *, 0::DOUBLE AS low, 0 AS step FROM covers
    UNION ALL
    SELECT * REPLACE (
        CASE WHEN list_sum([p.reserve * pow((1 + low + pow(0.5, step)) / logged, p.lag) FOR p IN parts]) >= exhaustion
             THEN low ELSE low + pow(0.5, step) END AS low,
        step + 1 AS step)
    FROM search
    WHERE step < 21
)
SELECT run_id, portfolio_id, method, booked_reserve, exhaustion,
       CASE WHEN list_sum([p.reserve * pow(1 / logged, p.lag) FOR p IN parts]) >= exhaustion THEN 'already_exhausted'
            WHEN list_sum([p.reserve * pow(3 / logged, p.lag) FOR p IN parts]) >= exhaustion THEN 'solved'
            ELSE 'unreachable' END AS outcome,
       CASE outcome WHEN 'already_exhausted' THEN 0 WHEN 'solved' THEN low + pow(0.5, 21) END AS inflation_shock
FROM search
WHERE step = 21
