{prelude}
SELECT gender, age, city_category, CAST(sum(revenue) AS DECIMAL(22, 2)) AS total_purchase_amount
FROM wh
GROUP BY gender, age, city_category
ORDER BY city_category NULLS FIRST, gender NULLS FIRST, age NULLS FIRST
