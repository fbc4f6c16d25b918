-- The days of the whole years that the business dates span.
WITH business_dates AS (
    SELECT unnest([accident_date, report_date, close_date]) AS seen FROM clean_headers
    UNION ALL
    SELECT transaction_date FROM transaction_fact
), calendar AS (
    SELECT unnest(generate_series(
        make_date(year(min(seen)), 1, 1), make_date(year(max(seen)), 12, 31), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM business_dates
)
SELECT calendar_date, year(calendar_date)::INT AS calendar_year, month(calendar_date)::INT AS month_no,
       monthname(calendar_date) AS month_name, quarter(calendar_date)::INT AS quarter_no,
       'Qtr ' || quarter(calendar_date) AS quarter_name, day(calendar_date)::INT AS day_of_month
FROM calendar
