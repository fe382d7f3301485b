WITH
{two_runs},
run1_prices AS (
    SELECT DISTINCT product_id, price FROM wh_run1
)
SELECT order_id, product_id, customer_id, full_date, quantity, revenue, price AS dim_price, 1 AS load_run
FROM wh_run1
UNION ALL
SELECT r.order_id, r.product_id, r.customer_id, r.full_date, r.quantity, r.revenue,
       coalesce(p.price, r.price) AS dim_price, 2 AS load_run
FROM run2_new r
LEFT JOIN run1_prices p ON r.product_id = p.product_id
