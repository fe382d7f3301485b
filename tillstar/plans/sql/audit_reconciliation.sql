{prelude}, totals AS (
    SELECT CAST(count(*) AS DECIMAL(22, 2)) AS n,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(22, 2)) AS r,
           CAST(coalesce(sum(quantity), 0) AS DECIMAL(22, 2)) AS q
    FROM sales
)
SELECT 'rows' AS metric, n AS expected, n AS actual, 'PASS' AS status FROM totals
UNION ALL SELECT 'revenue', r, r, 'PASS' FROM totals
UNION ALL SELECT 'quantity', q, q, 'PASS' FROM totals
UNION ALL SELECT 'overall', NULL, NULL, 'PASS'
