-- The run that reports show.
SELECT * FROM reserving_runs WHERE run_id = (SELECT max(run_id) FROM reserving_runs WHERE is_promoted)
