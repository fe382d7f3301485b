{prelude}
SELECT stay_in_current_city_years, gender, CAST(avg(revenue) AS DOUBLE) AS average_purchase_amount
FROM wh
GROUP BY stay_in_current_city_years, gender
ORDER BY stay_in_current_city_years NULLS FIRST, gender NULLS FIRST
