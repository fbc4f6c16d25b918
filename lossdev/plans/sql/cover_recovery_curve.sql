-- Each cover's recovery at shocks from 0 to 20 percent.
WITH stressed AS (
    SELECT *, list_sum([p.unpaid * pow(1 + shock_pct / 100, p.lag) FOR p IN parts]) AS stressed_reserve
    FROM cover_layers
    JOIN range(21) AS shocks(shock_pct) ON true
)
SELECT portfolio_id, booked_method, shock_pct::INT AS shock_pct, stressed_reserve,
       CASE WHEN adc_limit IS NOT NULL THEN least(greatest(stressed_reserve - attachment, 0), adc_limit) END AS recovery,
       recovery - premium AS net_benefit, stressed_reserve - recovery AS retained_reserve
FROM stressed
