SELECT strftime(date, '%Y%m%d')::INT AS date_key, date, day(date)::INT AS day, month(date)::INT AS month,
       monthname(date) AS month_name, quarter(date)::INT AS quarter, year(date)::INT AS year,
       dayofweek(date)::INT AS weekday, dayname(date) AS weekday_name, week(date)::INT AS iso_week
FROM calendar
