-- Every cohort with each 31 December at which it is looked at.
SELECT DISTINCT portfolio_id, rating_group, accident_year,
       (12 * (calendar_year - accident_year + 1))::INT AS dev_age_months, make_date(calendar_year, 12, 31) AS year_end
FROM clean_headers
JOIN range(2020, 2026) AS years(calendar_year) ON calendar_year - accident_year BETWEEN 0 AND 5
