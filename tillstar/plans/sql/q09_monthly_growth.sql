{prelude}, monthly AS (
    SELECT product_category, year, month, CAST(sum(revenue) AS DECIMAL(22, 2)) AS monthly_revenue
    FROM wh
    WHERE year = 2024
    GROUP BY product_category, year, month
),
lagged AS (
    SELECT *, CAST(lag(monthly_revenue, 1, 0) OVER (PARTITION BY product_category ORDER BY year, month) AS DECIMAL(22, 2)) AS previous_month_revenue
    FROM monthly
)
SELECT product_category, year, month, monthly_revenue, previous_month_revenue,
       CAST(monthly_revenue - previous_month_revenue AS DOUBLE) / CAST(previous_month_revenue AS DOUBLE) * 100 AS growth_percentage
FROM lagged
WHERE previous_month_revenue > 0
