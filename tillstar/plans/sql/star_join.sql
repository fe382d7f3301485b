{prelude}
SELECT order_id, product_id, customer_id, quantity, revenue, product_category, price, supplier_id, supplier_name,
       store_id, store_name, gender, age, occupation, city_category, stay_in_current_city_years, marital_status,
       full_date, year, month, month_name, quarter, weekday, season
FROM wh
