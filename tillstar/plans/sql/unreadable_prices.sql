{prelude}, firsts AS (
    SELECT * FROM (
        SELECT p.line_no, f.product_id, p.price AS price_text, f.price_text AS filled,
               row_number() OVER (PARTITION BY f.product_id ORDER BY f.line_no) AS rn
        FROM pm_filled f JOIN product_master p ON f.line_no = p.line_no
    ) WHERE rn = 1
)
SELECT product_id, line_no, price_text
FROM firsts
WHERE NOT coalesce(regexp_full_match(replace(filled, '$', ''), '[+-]?[0-9]+(\.[0-9]+)?'), false)
