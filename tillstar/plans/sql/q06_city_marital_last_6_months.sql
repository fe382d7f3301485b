{prelude}
SELECT city_category, CASE WHEN marital_status = 1 THEN 'Married' ELSE 'Single' END AS marital_status,
       year, month_name, CAST(sum(revenue) AS DECIMAL(22, 2)) AS total_purchase_amount
FROM wh
WHERE full_date >= CAST(DATE '2025-12-31' - INTERVAL 6 MONTH AS DATE)
GROUP BY 1, 2, 3, 4
ORDER BY city_category NULLS FIRST, year, month_name, marital_status
