{prelude}
SELECT store_name, year, quarter, CAST(sum(revenue) AS DECIMAL(22, 2)) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM wh
GROUP BY store_name, year, quarter
ORDER BY store_name, year, quarter
