SELECT 'product_master' AS source, line_no, price AS price_text FROM product_master
UNION ALL
SELECT 'product_master_update' AS source, line_no, price AS price_text FROM product_master_update
