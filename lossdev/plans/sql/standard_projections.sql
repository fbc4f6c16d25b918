-- The projections under the assumed trend in the base and stress scenarios.
SELECT * FROM scenario_projections WHERE variant = 'Assumed' AND scenario <> 'Grid'
