{prelude}
SELECT age, day_type, CAST(sum(revenue) AS DECIMAL(22, 2)) AS total_sales
FROM wh
WHERE year = 2024
GROUP BY age, day_type
ORDER BY age NULLS FIRST, day_type
