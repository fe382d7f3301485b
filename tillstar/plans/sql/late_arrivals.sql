{prelude}, gaps AS (
    SELECT CAST(year(received_at) AS INTEGER) AS arrival_year,
           CAST(month(received_at) AS INTEGER) AS arrival_month,
           CAST(date_diff('day', full_date, CAST(received_at AS DATE)) AS INTEGER) AS days_late
    FROM sales
    WHERE NOT fallback
)
SELECT arrival_year, arrival_month, count(*) AS lines,
       count(*) FILTER (WHERE days_late > 14) AS late_lines,
       max(days_late) AS max_days_late
FROM gaps
GROUP BY arrival_year, arrival_month
ORDER BY arrival_year, arrival_month
