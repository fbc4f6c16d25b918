-- The promoted run's figures with their reserves.
SELECT * FROM recorded_results SEMI JOIN promoted_run USING (run_id)
