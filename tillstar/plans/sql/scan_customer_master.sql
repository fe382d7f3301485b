SELECT line_no, customer_id, gender, age, occupation, city_category, stay_in_current_city_years, marital_status
FROM customer_master
