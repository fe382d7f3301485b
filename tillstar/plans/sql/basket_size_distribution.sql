{prelude}, per_order AS (
    SELECT order_id, count(DISTINCT product_id) AS products_per_order
    FROM wh
    GROUP BY order_id
)
SELECT CAST(products_per_order AS BIGINT) AS products_per_order, count(*) AS orders
FROM per_order
GROUP BY products_per_order
ORDER BY products_per_order
