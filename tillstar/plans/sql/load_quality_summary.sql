{prelude}
SELECT (SELECT count(*) FROM feed) AS lines_read,
       (SELECT count(*) FROM feed) - (SELECT count(*) FROM dedup) AS duplicate_lines,
       (SELECT count(*) FROM quantities WHERE q IS NULL) AS rejected_lines,
       (SELECT count(*) FROM typed t WHERE NOT EXISTS (SELECT 1 FROM pm WHERE pm.product_id = t.product_id)) AS unmatched_lines,
       (SELECT count(*) FROM wh) AS facts,
       (SELECT count(*) FROM wh w WHERE NOT EXISTS (SELECT 1 FROM cm WHERE cm.customer_id = w.customer_id)) AS unknown_customer_facts,
       (SELECT count(*) FROM sales WHERE fallback) AS fallback_date_facts,
       (SELECT count(*) FROM sales WHERE price = 0) AS zero_price_facts
