{prelude}, baskets AS (
    SELECT DISTINCT order_id, product_id FROM wh
)
SELECT a.product_id AS product1_id, b.product_id AS product2_id, count(*) AS times_bought_together
FROM baskets a
JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id
ORDER BY times_bought_together DESC, product1_id, product2_id
LIMIT 5
