-- Claims and money per handler.
SELECT handler_id, s.portfolio_id, name, assigned_rating_group AS rating_group, count(*) AS claim_count,
       count(*) FILTER (status = 'Open') AS open_claims, sum(cumulative_paid)::DECIMAL(28, 2) AS paid,
       rank() OVER (PARTITION BY s.portfolio_id ORDER BY count(*) DESC)::INT AS busiest_rank
FROM claim_fact f
JOIN claims_handlers s USING (handler_id)
WHERE f.rating_group <> 'Unclassified'
GROUP BY handler_id, s.portfolio_id, name, assigned_rating_group
