WITH
{two_runs},
facts AS (
    SELECT w.*, p.price AS full_price FROM wh_run1 w JOIN pm_run1 p ON w.product_id = p.product_id
    UNION ALL
    SELECT w.*, p.price AS full_price FROM run2_new w JOIN pm_run2 p ON w.product_id = p.product_id
)
SELECT r.order_id, r.product_id, r.customer_id, r.full_date AS return_date, r.quantity, r.revenue,
       b.order_id AS purchase_order_id, b.full_date AS purchase_date,
       CAST(round(r.quantity * b.full_price, 2) AS DECIMAL(22, 2)) AS revenue_as_paid
FROM facts r
LEFT JOIN facts b ON r.customer_id <> '' AND b.customer_id = r.customer_id AND b.product_id = r.product_id
    AND b.quantity > 0 AND b.full_date <= r.full_date
WHERE r.quantity < 0
QUALIFY row_number() OVER (
    PARTITION BY r.order_id, r.product_id
    ORDER BY b.full_date DESC NULLS LAST, b.received_at DESC, b.feed_file DESC, b.line_no DESC
) = 1
