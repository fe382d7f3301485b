{prelude}, totals AS (
    SELECT product_category, city_category, CAST(sum(revenue) AS DECIMAL(22, 2)) AS total_revenue
    FROM wh
    GROUP BY product_category, city_category
)
SELECT product_category, city_category, total_revenue
FROM (SELECT *, rank() OVER (PARTITION BY product_category ORDER BY total_revenue DESC) AS rnk FROM totals)
WHERE rnk <= 5
ORDER BY product_category, total_revenue DESC, city_category NULLS FIRST
