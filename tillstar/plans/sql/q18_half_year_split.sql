{prelude}
SELECT product_id,
       CAST(sum(CASE WHEN month <= 6 THEN revenue ELSE 0 END) AS DECIMAL(22, 2)) AS h1_revenue,
       CAST(sum(CASE WHEN month <= 6 THEN quantity ELSE 0 END) AS BIGINT) AS h1_quantity,
       CAST(sum(CASE WHEN month > 6 THEN revenue ELSE 0 END) AS DECIMAL(22, 2)) AS h2_revenue,
       CAST(sum(CASE WHEN month > 6 THEN quantity ELSE 0 END) AS BIGINT) AS h2_quantity,
       CAST(sum(revenue) AS DECIMAL(22, 2)) AS total_yearly_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_yearly_quantity
FROM wh
GROUP BY product_id
ORDER BY total_yearly_revenue DESC, product_id
