{prelude}, totals AS (
    SELECT product_category, occupation, CAST(sum(revenue) AS DECIMAL(22, 2)) AS total_sales
    FROM wh
    GROUP BY product_category, occupation
)
SELECT product_category, occupation, total_sales
FROM (SELECT *, rank() OVER (PARTITION BY product_category ORDER BY total_sales DESC) AS rnk FROM totals)
WHERE rnk <= 5
ORDER BY product_category, total_sales DESC, occupation NULLS FIRST
