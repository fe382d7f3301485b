{prelude}
SELECT order_id, customer_id, product_id, quantity, sale_date,
       CAST(received_at AS TIMESTAMP) AS received_at, feed_file, line_no
FROM typed
