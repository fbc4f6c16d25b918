-- The raw headers, one row per claim.
SELECT DISTINCT * FROM claims_header
