{prelude}
SELECT feed_file, line_no, CAST(received_at AS TIMESTAMP) AS received_at,
       order_id, customer_id, product_id, quantity, sale_date
FROM dedup
