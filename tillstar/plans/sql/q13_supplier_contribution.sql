{prelude}
SELECT store_name, supplier_name, product_id, CAST(sum(revenue) AS DECIMAL(22, 2)) AS total_sales
FROM wh
GROUP BY store_name, supplier_name, product_id
ORDER BY store_name, supplier_name, total_sales DESC, product_id
