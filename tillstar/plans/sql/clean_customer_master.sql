{prelude}
SELECT customer_id, gender, age, occupation, city_category, stay_in_current_city_years, marital_status
FROM cm
