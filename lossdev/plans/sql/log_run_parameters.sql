-- Every assumption of a run as one long table.
SELECT portfolio_id, unnest(['plan_loss_ratio', 'ext_tail_factor', 'expense_ratio']) AS parameter_name, rating_group,
       unnest([plan_loss_ratio, ext_tail_factor, expense_ratio]) AS value
FROM assumptions_by_group
UNION ALL
SELECT DISTINCT portfolio_id, parameter, NULL, value FROM assumptions_by_group JOIN assumptions_global ON true
UNION ALL
SELECT portfolio_id, 'estimated_loss_trend', rating_group, estimated_trend FROM severity_trend
