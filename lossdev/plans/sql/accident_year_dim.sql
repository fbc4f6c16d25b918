-- Each portfolio's accident years and whether they are mature.
SELECT DISTINCT portfolio_id, accident_year, accident_year <= 2020 AS is_mature FROM claims_header
