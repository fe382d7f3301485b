{prelude}, monthly AS (
    SELECT store_name, supplier_name, year, month, CAST(sum(revenue) AS DECIMAL(22, 2)) AS monthly_revenue
    FROM wh
    GROUP BY store_name, supplier_name, year, month
),
lagged AS (
    SELECT *, CAST(lag(monthly_revenue, 1, 0) OVER (PARTITION BY store_name, supplier_name ORDER BY year, month) AS DECIMAL(22, 2)) AS prev
    FROM monthly
)
SELECT store_name, supplier_name, year, month,
       CAST(monthly_revenue - prev AS DOUBLE) / CAST(prev AS DOUBLE) * 100 AS volatility_percentage
FROM lagged
WHERE prev > 0
ORDER BY store_name, supplier_name, year, month
