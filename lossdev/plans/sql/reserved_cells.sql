-- The paid triangle of the groups that have assumptions.
SELECT * FROM paid_triangle SEMI JOIN assumptions_by_group USING (portfolio_id, rating_group)
