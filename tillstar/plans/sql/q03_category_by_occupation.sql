{prelude}
SELECT product_category, occupation, CAST(sum(revenue) AS DECIMAL(22, 2)) AS total_sales
FROM wh
GROUP BY product_category, occupation
ORDER BY product_category, total_sales DESC, occupation NULLS FIRST
