{prelude}
SELECT sale_date, full_date, fallback
FROM parsed_dates
