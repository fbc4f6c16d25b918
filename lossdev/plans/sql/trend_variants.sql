-- Each group's totals under three loss trends.
SELECT portfolio_id, rating_group, variant, method, scenario, trend AS loss_trend,
       CASE WHEN count(reserve) = count(*) THEN sum(paid + reserve) END AS ultimate,
       CASE WHEN count(reserve) = count(*) THEN sum(reserve) END AS reserve
FROM scenario_projections
WHERE scenario <> 'Grid'
GROUP BY portfolio_id, rating_group, variant, method, scenario, trend
