{prelude}, daily AS (
    SELECT product_id, date_key, CAST(sum(revenue) AS DECIMAL(22, 2)) AS daily_revenue
    FROM wh
    GROUP BY product_id, date_key
),
judged AS (
    SELECT *, sum(daily_revenue) OVER (PARTITION BY product_id) AS total, count(*) OVER (PARTITION BY product_id) AS days
    FROM daily
)
SELECT date_key, product_id, daily_revenue, CAST(total AS DOUBLE) / days AS avg_daily_revenue
FROM judged
WHERE daily_revenue * days > total * 2
ORDER BY daily_revenue DESC, product_id, date_key
