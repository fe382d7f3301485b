SELECT line_no, product_id, product_category, price, supplier_id, supplier_name, store_id, store_name
FROM product_master
