-- The tail factor that uses up each cover.
WITH RECURSIVE covers AS (
    SELECT portfolio_id, booked_method, booked_reserve, exhaustion,
           list({'paid': paid, 'cdf': cdf, 'own': on_level_premium * credibility_z * indication / tf,
                 'planned': on_level_premium * (1 - credibility_z) * plan_loss_ratio / tf}) AS cohorts
    FROM cover_layers
    JOIN standard_projections USING (portfolio_id)
    WHERE method = booked_method AND scenario = 'Base' AND exhaustion IS NOT NULL
    GROUP BY portfolio_id, booked_method, booked_reserve, exhaustion
), search AS (
    -- Steps -2 and -1 try the two ends; the steps from 0 on try the midpoints.
    SELECT *, -2 AS step, 1::DOUBLE AS low, 1::DOUBLE AS tail, 'solved' AS outcome FROM covers
    UNION ALL
    SELECT portfolio_id, booked_method, booked_reserve, exhaustion, cohorts, step + 1, next_low,
           CASE WHEN step = -2 THEN 3 ELSE next_low + pow(0.5, step + 1) END,
           CASE WHEN step = -2 AND exhausts THEN 'already_exhausted'
                WHEN step = -1 AND NOT exhausts AND outcome = 'solved' THEN 'unreachable' ELSE outcome END
    FROM (
        SELECT *, CASE WHEN step < 0 OR exhausts THEN low ELSE tail END AS next_low
        FROM (
            SELECT *, list_sum([greatest(0, CASE booked_method
                WHEN 'ChainLadder' THEN k.paid * k.cdf * tail - k.paid
                WHEN 'ExpectedClaims' THEN k.own * tail + k.planned - k.paid
                ELSE (k.own * tail + k.planned) * (1 - 1 / (k.cdf * tail)) END) FOR k IN cohorts]) >= exhaustion AS exhausts
            FROM search
            WHERE step < 21
        )
    )
)
SELECT portfolio_id, booked_method, booked_reserve, exhaustion, outcome,
       CASE outcome WHEN 'already_exhausted' THEN 1 WHEN 'solved' THEN tail END AS tail_factor
FROM search
WHERE step = 21
