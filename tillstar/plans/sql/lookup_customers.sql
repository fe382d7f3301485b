{prelude}
SELECT e.order_id, e.product_id, e.customer_id, c.gender, c.age, c.occupation, c.city_category,
       c.stay_in_current_city_years, coalesce(c.marital_status, 0) AS marital_status
FROM enriched e
LEFT JOIN cm c ON e.customer_id = c.customer_id
