{prelude}
SELECT count(*) AS total_lines,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, product_id FROM feed)) AS unique_pairs,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, product_id FROM feed)) AS duplicates
FROM feed
