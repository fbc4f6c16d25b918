-- The layer of each portfolio and method whose reserves are all known, with its stressed cohorts as a list.
WITH booked AS (
    SELECT portfolio_id, method AS booked_method, sum(reserve) FILTER (scenario = 'Base') AS booked_reserve,
           list({'unpaid': unpaid, 'lag': lag}) FILTER (scenario = 'Extension') AS parts
    FROM standard_projections
    GROUP BY portfolio_id, method
    HAVING count(reserve) = count(*)
)
SELECT booked.*, ext_inflation_shock, booked_reserve * adc_attachment_pct AS attachment,
       booked_reserve * adc_exhaustion_pct AS exhaustion, exhaustion - attachment AS adc_limit,
       adc_limit * adc_rate_on_line AS premium
FROM booked
JOIN book_parameters ON true
