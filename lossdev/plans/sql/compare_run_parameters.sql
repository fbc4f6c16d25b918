-- The assumptions in which each other run differs from the promoted one.
WITH promoted AS (
    SELECT * FROM parameter_history SEMI JOIN promoted_run USING (run_id)
), others AS (
    SELECT * FROM parameter_history
    WHERE run_id <> (SELECT run_id FROM promoted_run) AND portfolio_id IN (SELECT portfolio_id FROM promoted)
), baseline AS (
    SELECT o.run_id, portfolio_id, parameter_name, rating_group, value
    FROM (SELECT DISTINCT run_id, portfolio_id FROM others) o
    JOIN promoted USING (portfolio_id)
)
SELECT coalesce(o.run_id, b.run_id) AS run_id, coalesce(o.portfolio_id, b.portfolio_id) AS portfolio_id,
       coalesce(o.parameter_name, b.parameter_name) AS parameter_name, coalesce(o.rating_group, b.rating_group) AS rating_group,
       CASE WHEN b.run_id IS NULL THEN 'added' WHEN o.run_id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       o.value, b.value AS promoted_value
FROM others o
FULL JOIN baseline b ON o.run_id = b.run_id AND o.portfolio_id = b.portfolio_id AND o.parameter_name = b.parameter_name
    AND o.rating_group IS NOT DISTINCT FROM b.rating_group
WHERE o.run_id IS NULL OR b.run_id IS NULL OR o.value IS DISTINCT FROM b.value
