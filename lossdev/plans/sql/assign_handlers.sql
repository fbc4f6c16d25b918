-- Each claim's handler, picked from its group's pool by the digest of its id.
WITH pools AS (
    SELECT portfolio_id, assigned_rating_group AS rating_group, list(handler_id ORDER BY handler_id) AS pool
    FROM claims_handlers
    WHERE role = 'Claims Handler'
    GROUP BY portfolio_id, assigned_rating_group
)
SELECT claim_id, portfolio_id, rating_group,
       pool[('0x' || substr(md5(claim_id), 1, 8))::BIGINT % len(pool) + 1] AS handler_id, len(pool)::INT AS pool_size
FROM clean_headers
JOIN pools USING (portfolio_id, rating_group)
