-- Each portfolio's claims, premium and booked reserve.
SELECT f.portfolio_id, count(d.claim_id) AS claim_count, count(*) FILTER (d.status = 'Open') AS open_claims,
       coalesce(sum(cumulative_paid) FILTER (d.claim_id IS NOT NULL), 0)::DECIMAL(28, 2) AS paid,
       avg(time_to_settle_days) AS avg_time_to_settle_days,
       (SELECT sum(1000 * earned_premium_000) FROM premium_rate_fact p
        WHERE p.portfolio_id = f.portfolio_id AND p.rating_group <> 'Unclassified') AS earned_premium,
       (SELECT run_id FROM promoted_run) AS run_id, (SELECT label FROM promoted_run) AS run_label,
       (SELECT sum(reserve) FROM promoted_results r
        WHERE r.portfolio_id = f.portfolio_id AND r.rating_group <> 'Unclassified'
          AND scenario = 'Base' AND method = 'BornhuetterFerguson') AS booked_reserve
FROM claim_fact f
LEFT JOIN (SELECT * FROM claim_durations WHERE rating_group <> 'Unclassified') d ON d.claim_id = f.claim_id
GROUP BY f.portfolio_id
