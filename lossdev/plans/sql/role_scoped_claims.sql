-- How much each member of staff may see.
WITH seen AS (
    SELECT s.handler_id, claim_id, rating_group, cumulative_paid
    FROM claims_handlers s
    JOIN claim_fact f USING (portfolio_id)
    WHERE (role = 'Claims Handler' AND f.handler_id = s.handler_id) OR role IN ('Reserving Actuary', 'Senior Management')
)
SELECT handler_id, portfolio_id, role, count(claim_id) AS visible_claims, count(DISTINCT rating_group) AS visible_groups,
       coalesce(sum(transactions), 0)::BIGINT AS visible_transactions,
       coalesce(sum(cumulative_paid), 0)::DECIMAL(28, 2) AS visible_paid
FROM claims_handlers
LEFT JOIN seen USING (handler_id)
LEFT JOIN (SELECT claim_id, count(*) AS transactions FROM transaction_fact GROUP BY claim_id) USING (claim_id)
GROUP BY handler_id, portfolio_id, role
