{prelude}
SELECT product_id, product_category, price, supplier_id, supplier_name, store_id, store_name
FROM pm
