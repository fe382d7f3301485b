{prelude}
SELECT product_category, season, CAST(sum(revenue) AS DECIMAL(22, 2)) AS total_sales
FROM wh
GROUP BY product_category, season
ORDER BY product_category, season
