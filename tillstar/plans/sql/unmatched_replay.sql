WITH
{whole},
{later}
SELECT t.order_id, t.product_id, t.customer_id, t.quantity, s.order_id IS NOT NULL AS loaded, s.full_date, s.revenue
FROM typed_whole t
LEFT JOIN sales_later s ON t.order_id = s.order_id AND t.product_id = s.product_id
WHERE NOT EXISTS (SELECT 1 FROM pm_whole p WHERE p.product_id = t.product_id)
