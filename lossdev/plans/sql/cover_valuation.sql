-- Each cover at the assumed shock and at its breakeven.
WITH RECURSIVE search AS (
    SELECT portfolio_id, booked_method, parts, exhaustion, 0::DOUBLE AS low, 0 AS step FROM cover_layers
    UNION ALL
    SELECT portfolio_id, booked_method, parts, exhaustion,
           CASE WHEN list_sum([p.unpaid * pow(1 + low + pow(0.5, step), p.lag) FOR p IN parts]) >= exhaustion
                THEN low ELSE low + pow(0.5, step) END,
           step + 1
    FROM search
    WHERE step < 21
), breakevens AS (
    SELECT portfolio_id, booked_method,
           CASE WHEN list_sum([p.unpaid FOR p IN parts]) >= exhaustion THEN 0
                WHEN list_sum([p.unpaid * pow(3, p.lag) FOR p IN parts]) >= exhaustion THEN low + pow(0.5, 21) END AS breakeven
    FROM search
    WHERE step = 21
), scenarios AS (
    SELECT *, unnest(['Assumed stress', 'Breakeven']) AS scenario, unnest([ext_inflation_shock, breakeven]) AS inflation_shock
    FROM cover_layers
    JOIN breakevens USING (portfolio_id, booked_method)
), stressed AS (
    SELECT *, list_sum([p.unpaid * pow(1 + inflation_shock, p.lag) FOR p IN parts]) AS stressed_reserve FROM scenarios
)
SELECT portfolio_id, booked_method, scenario, inflation_shock, stressed_reserve, booked_reserve, attachment, exhaustion,
       adc_limit, premium,
       CASE WHEN stressed_reserve + adc_limit IS NOT NULL THEN least(greatest(stressed_reserve - attachment, 0), adc_limit) END
           AS recovery,
       recovery - premium AS net_benefit
FROM stressed
