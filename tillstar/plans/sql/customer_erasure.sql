{prelude},
latest AS (
    SELECT customer_id, max(full_date) AS last_date
    FROM wh
    GROUP BY customer_id
)
SELECT CASE WHEN last_date < DATE '2025-01-01' THEN '' ELSE customer_id END AS customer_id, count(*) AS facts,
       CAST(sum(revenue) AS DECIMAL(22, 2)) AS revenue, max(full_date) AS last_date
FROM wh JOIN latest USING (customer_id)
GROUP BY ALL
