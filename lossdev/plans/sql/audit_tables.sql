-- Row counts against their bounds.
WITH counts(check_name, target, table_rows, counted_rows) AS (
    SELECT 'not_null', 'fct_data_quality_exceptions.source_table', count(*), count(*) - count(source_table) FROM exception_log
    UNION ALL SELECT 'not_null', 'fct_data_quality_exceptions.rule_name', count(*), count(*) - count(rule_name) FROM exception_log
    UNION ALL SELECT 'not_null', 'reserving_runs.run_id', count(*), count(*) - count(run_id) FROM reserving_runs
    UNION ALL SELECT 'not_null', 'reserving_runs.invocation_id', count(*), count(*) - count(invocation_id) FROM reserving_runs
    UNION ALL SELECT 'not_null', 'reserving_runs.is_promoted', count(*), count(*) - count(is_promoted) FROM reserving_runs
    UNION ALL SELECT 'not_null', 'parameter_history.run_id', count(*), count(*) - count(run_id) FROM parameter_history
    UNION ALL SELECT 'not_null', 'parameter_history.parameter_name', count(*), count(*) - count(parameter_name) FROM parameter_history
    UNION ALL SELECT 'not_null', 'reserve_history.run_id', count(*), count(*) - count(run_id) FROM reserve_history
    UNION ALL SELECT 'no_duplicate_transactions', 'duplicate_groups', count(*), count(*) FROM duplicate_groups
    UNION ALL SELECT 'at_most_one_promoted', 'reserving_runs', count(*), count(*) FILTER (is_promoted) FROM reserving_runs
    UNION ALL
    SELECT 'no_date_violations', 'claims_transactions', count(*),
           count(h.claim_id) FILTER (transaction_date > DATE '2025-12-31' OR transaction_date < report_date)
    FROM claims_transactions t LEFT JOIN distinct_headers h ON h.claim_id = t.claim_id
)
SELECT *, CASE WHEN check_name <> 'at_most_one_promoted' THEN 0 END::BIGINT AS min_rows,
       (check_name = 'at_most_one_promoted')::BIGINT AS max_rows, counted_rows <= max_rows AS passed
FROM counts
