-- Each portfolio's rows and payments from the raw extract to the reserved figures.
WITH judged AS (
    SELECT h.portfolio_id, is_valid, a.portfolio_id IS NOT NULL AS is_reserved,
           CASE WHEN transaction_type = 'Payment' THEN amount_numeric END AS paid,
           EXISTS (
               SELECT 1 FROM paid_triangle c
               WHERE (c.portfolio_id, c.rating_group, c.accident_year) = (h.portfolio_id, h.rating_group, h.accident_year)
                 AND year(t.transaction_date) <= c.accident_year + c.dev_age_months // 12 - 1
           ) AS in_a_cell
    FROM flag_transactions t
    LEFT JOIN clean_headers h USING (claim_id)
    LEFT JOIN assumptions_by_group a ON a.portfolio_id = h.portfolio_id AND a.rating_group = h.rating_group
)
SELECT portfolio_id, count(*) AS raw_rows,
       count(*) FILTER (is_valid) AS valid_rows,
       count(*) FILTER (NOT is_valid) AS quarantined_rows,
       coalesce(sum(paid), 0)::DECIMAL(28, 2) AS raw_paid,
       coalesce(sum(paid) FILTER (NOT is_valid), 0)::DECIMAL(28, 2) AS quarantined_paid,
       coalesce(sum(paid) FILTER (is_valid AND NOT is_reserved), 0)::DECIMAL(28, 2) AS unreserved_paid,
       coalesce(sum(paid) FILTER (is_valid AND is_reserved AND NOT in_a_cell), 0)::DECIMAL(28, 2) AS outside_triangle_paid,
       (SELECT coalesce(sum(paid_to_date), 0) FROM chain_ladder c WHERE c.portfolio_id = j.portfolio_id)::DECIMAL(28, 2)
           AS reserved_paid
FROM judged j
GROUP BY portfolio_id
