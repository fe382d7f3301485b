{prelude}, quarterly AS (
    SELECT store_name, quarter, CAST(sum(revenue) AS DECIMAL(22, 2)) AS quarterly_revenue
    FROM wh
    WHERE year = 2024
    GROUP BY store_name, quarter
),
lagged AS (
    SELECT *, CAST(lag(quarterly_revenue, 1, 0) OVER (PARTITION BY store_name ORDER BY quarter) AS DECIMAL(22, 2)) AS previous_quarter_revenue
    FROM quarterly
)
SELECT store_name, quarter, quarterly_revenue, previous_quarter_revenue,
       CAST(quarterly_revenue - previous_quarter_revenue AS DOUBLE) / CAST(previous_quarter_revenue AS DOUBLE) * 100 AS growth_rate
FROM lagged
WHERE previous_quarter_revenue > 0
ORDER BY store_name, quarter
