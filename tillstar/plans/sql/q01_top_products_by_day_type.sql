{prelude}, ranked AS (
    SELECT year, month_name, day_type, product_id, CAST(sum(revenue) AS DECIMAL(22, 2)) AS total_revenue,
           rank() OVER (PARTITION BY year, month_name, day_type ORDER BY sum(revenue) DESC) AS rnk
    FROM wh
    WHERE year = 2024
    GROUP BY year, month_name, day_type, product_id
)
SELECT year, month_name, day_type, product_id, total_revenue
FROM ranked
WHERE rnk <= 5
ORDER BY year, month_name, day_type, total_revenue DESC, product_id
