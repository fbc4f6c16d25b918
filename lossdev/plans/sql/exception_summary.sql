-- The exceptions counted by table and rule, by each alone, and overall.
SELECT ['table_rule', 'table', 'rule', 'all'][grouping(source_table, rule_name) + 1] AS grain, source_table, rule_name,
       count(*) AS exception_count, count(DISTINCT (source_table, record_key)) AS record_count
FROM exception_log
GROUP BY CUBE (source_table, rule_name)
