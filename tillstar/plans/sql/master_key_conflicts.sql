{prelude}, pclean AS (
    SELECT line_no, product_id, product_category,
           coalesce(CASE WHEN regexp_full_match(replace(price_text, '$', ''), '[+-]?[0-9]+(\.[0-9]+)?')
                         THEN TRY_CAST(replace(price_text, '$', '') AS DECIMAL(18, 6)) END, CAST(0 AS DECIMAL(18, 6))) AS price,
           coalesce(CASE WHEN regexp_full_match(supplier_text, '[+-]?[0-9]+(\.[0-9]+)?')
                         THEN TRY_CAST(trunc(TRY_CAST(supplier_text AS DECIMAL(38, 6))) AS INTEGER) END, 0) AS supplier_id,
           supplier_name,
           coalesce(CASE WHEN regexp_full_match(store_text, '[+-]?[0-9]+(\.[0-9]+)?')
                         THEN TRY_CAST(trunc(TRY_CAST(store_text AS DECIMAL(38, 6))) AS INTEGER) END, 0) AS store_id,
           store_name,
           min(line_no) OVER (PARTITION BY product_id) AS kept
    FROM pm_filled
),
cclean AS (
    SELECT line_no, customer_id, gender, age, occupation, city_category, stay_in_current_city_years,
           coalesce(CASE WHEN regexp_full_match(marital_text, '[0-9]+') THEN TRY_CAST(marital_text AS INTEGER) END, 0) AS marital_status,
           min(line_no) OVER (PARTITION BY customer_id) AS kept
    FROM cm_filled
)
SELECT 'product_master' AS source, a.product_id AS natural_key, a.line_no, a.kept AS kept_line_no,
       (a.product_category IS NOT DISTINCT FROM k.product_category AND a.price IS NOT DISTINCT FROM k.price
        AND a.supplier_id IS NOT DISTINCT FROM k.supplier_id AND a.supplier_name IS NOT DISTINCT FROM k.supplier_name
        AND a.store_id IS NOT DISTINCT FROM k.store_id AND a.store_name IS NOT DISTINCT FROM k.store_name) AS same_values
FROM pclean a JOIN pclean k ON k.line_no = a.kept
WHERE a.line_no <> a.kept
UNION ALL
SELECT 'customer_master' AS source, a.customer_id AS natural_key, a.line_no, a.kept AS kept_line_no,
       (a.gender IS NOT DISTINCT FROM k.gender AND a.age IS NOT DISTINCT FROM k.age
        AND a.occupation IS NOT DISTINCT FROM k.occupation AND a.city_category IS NOT DISTINCT FROM k.city_category
        AND a.stay_in_current_city_years IS NOT DISTINCT FROM k.stay_in_current_city_years
        AND a.marital_status IS NOT DISTINCT FROM k.marital_status) AS same_values
FROM cclean a JOIN cclean k ON k.line_no = a.kept
WHERE a.line_no <> a.kept
