SELECT date, year(date)::INT AS year, month(date)::INT AS month, monthname(date) AS month_name,
       quarter(date)::INT AS quarter, 'Qtr ' || quarter(date) AS quarter_label, day(date)::INT AS day
FROM (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date
    FROM (
        SELECT make_date(year(min(date)), 1, 1) AS first_day, make_date(year(max(date)), 12, 31) AS last_day
        FROM calendar
    )
)
