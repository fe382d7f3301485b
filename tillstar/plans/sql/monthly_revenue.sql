{prelude}
SELECT year, month, CAST(sum(revenue) AS DECIMAL(22, 2)) AS monthly_revenue
FROM wh
GROUP BY year, month
ORDER BY year, month
