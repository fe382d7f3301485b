{prelude}
SELECT gender, age, year, quarter, CAST(sum(revenue) AS DECIMAL(22, 2)) AS total_purchase_amount
FROM wh
WHERE year = 2024
GROUP BY gender, age, year, quarter
ORDER BY year, quarter, gender NULLS FIRST, age NULLS FIRST
