{prelude}
SELECT count(*) AS total_transactions,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(22, 2)) AS total_revenue,
       count(DISTINCT customer_id) AS unique_customers
FROM wh
