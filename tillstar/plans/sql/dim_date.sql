{prelude}
SELECT DISTINCT date_key, full_date, CAST(day(full_date) AS INTEGER) AS day, month, month_name, quarter, year,
       CAST(strftime(full_date, '%U') AS INTEGER) AS week, weekday, season
FROM wh
