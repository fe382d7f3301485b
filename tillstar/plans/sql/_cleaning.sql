WITH
feed AS (
    SELECT feed_file,
           line_no,
           received_at,
           coalesce(order_id, '') AS order_id,
           coalesce(customer_id, '') AS customer_id,
           coalesce(product_id, '') AS product_id,
           coalesce(quantity, '') AS quantity,
           coalesce(sale_date, '') AS sale_date
    FROM sales_feed
),
dedup AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY received_at, feed_file, line_no) AS rn
        FROM feed
    )
    WHERE rn = 1
),
quantities AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER) END AS q
    FROM dedup
),
typed AS (
    SELECT order_id, customer_id, product_id, q AS quantity, sale_date, received_at, feed_file, line_no
    FROM quantities
    WHERE q IS NOT NULL
),
pm_filled AS (
    SELECT line_no,
           CASE WHEN product_id IS NULL OR product_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 'Unknown' ELSE product_id END AS product_id,
           CASE WHEN product_category IS NULL OR product_category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 'Unknown' ELSE product_category END AS product_category,
           CASE WHEN price IS NULL OR price IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 'Unknown' ELSE price END AS price_text,
           CASE WHEN supplier_id IS NULL OR supplier_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 'Unknown' ELSE supplier_id END AS supplier_text,
           CASE WHEN supplier_name IS NULL OR supplier_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 'Unknown' ELSE supplier_name END AS supplier_name,
           CASE WHEN store_id IS NULL OR store_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 'Unknown' ELSE store_id END AS store_text,
           CASE WHEN store_name IS NULL OR store_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 'Unknown' ELSE store_name END AS store_name
    FROM product_master
),
pm AS (
    SELECT product_id,
           product_category,
           coalesce(CASE WHEN regexp_full_match(replace(price_text, '$', ''), '[+-]?[0-9]+(\.[0-9]+)?')
                         THEN TRY_CAST(replace(price_text, '$', '') AS DECIMAL(18, 6)) END,
                    CAST(0 AS DECIMAL(18, 6))) AS price,
           coalesce(CASE WHEN regexp_full_match(supplier_text, '[+-]?[0-9]+(\.[0-9]+)?')
                         THEN TRY_CAST(trunc(TRY_CAST(supplier_text AS DECIMAL(38, 6))) AS INTEGER) END, 0) AS supplier_id,
           supplier_name,
           coalesce(CASE WHEN regexp_full_match(store_text, '[+-]?[0-9]+(\.[0-9]+)?')
                         THEN TRY_CAST(trunc(TRY_CAST(store_text AS DECIMAL(38, 6))) AS INTEGER) END, 0) AS store_id,
           store_name
    FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY line_no) AS rn FROM pm_filled
    )
    WHERE rn = 1
),
cm_filled AS (
    SELECT line_no,
           CASE WHEN customer_id IS NULL OR customer_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 'Unknown' ELSE customer_id END AS customer_id,
           CASE WHEN gender IS NULL OR gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 'Unknown' ELSE gender END AS gender,
           CASE WHEN age IS NULL OR age IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 'Unknown' ELSE age END AS age,
           CASE WHEN occupation IS NULL OR occupation IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 'Unknown' ELSE occupation END AS occupation,
           CASE WHEN city_category IS NULL OR city_category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 'Unknown' ELSE city_category END AS city_category,
           CASE WHEN stay_in_current_city_years IS NULL OR stay_in_current_city_years IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 'Unknown' ELSE stay_in_current_city_years END AS stay_in_current_city_years,
           CASE WHEN marital_status IS NULL OR marital_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 'Unknown' ELSE marital_status END AS marital_text
    FROM customer_master
),
cm AS (
    SELECT customer_id, gender, age, occupation, city_category, stay_in_current_city_years,
           coalesce(CASE WHEN regexp_full_match(marital_text, '[0-9]+') THEN TRY_CAST(marital_text AS INTEGER) END, 0) AS marital_status
    FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY line_no) AS rn FROM cm_filled
    )
    WHERE rn = 1
),
date_texts AS (
    SELECT sale_date,
           trim(sale_date) AS t,
           CASE
               WHEN regexp_full_match(trim(sale_date), '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T](?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,9})?)?)?') THEN 1
               WHEN regexp_full_match(trim(sale_date), '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})') THEN 2
               WHEN regexp_full_match(trim(sale_date), '([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})') THEN 3
               WHEN regexp_full_match(trim(sale_date), '([0-9]{4})([0-9]{2})([0-9]{2})') THEN 4
               WHEN regexp_full_match(trim(sale_date), '([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})') THEN 5
               WHEN regexp_full_match(trim(sale_date), '([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{4})') THEN 6
               ELSE 0
           END AS shape,
           regexp_extract_all(trim(sale_date), '([0-9]+|[A-Za-z]+)', 1) AS tok
    FROM (SELECT DISTINCT sale_date FROM feed)
),
date_parts AS (
    SELECT sale_date,
           CAST(CASE WHEN shape IN (1, 3) THEN tok[1]
                     WHEN shape IN (2, 5, 6) THEN tok[3]
                     WHEN shape = 4 THEN substr(tok[1], 1, 4) END AS INTEGER) AS y,
           CASE WHEN shape IN (1, 3) THEN CAST(tok[2] AS INTEGER)
                WHEN shape = 2 THEN CAST(CASE WHEN CAST(tok[1] AS INTEGER) <= 12 THEN tok[1] ELSE tok[2] END AS INTEGER)
                WHEN shape = 4 THEN CAST(substr(tok[1], 5, 2) AS INTEGER)
                WHEN shape = 5 THEN nullif(list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(tok[1])), 0)
                WHEN shape = 6 THEN nullif(list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(tok[2])), 0)
           END AS m,
           CAST(CASE WHEN shape IN (1, 3) THEN tok[3]
                     WHEN shape = 2 THEN CASE WHEN CAST(tok[1] AS INTEGER) <= 12 THEN tok[2] ELSE tok[1] END
                     WHEN shape = 4 THEN substr(tok[1], 7, 2)
                     WHEN shape = 5 THEN tok[2]
                     WHEN shape = 6 THEN tok[1] END AS INTEGER) AS d
    FROM date_texts
),
parsed_dates AS (
    SELECT sale_date,
           coalesce(TRY_CAST(printf('%04d-%02d-%02d', y, m, d) AS DATE), DATE '2017-01-01') AS full_date,
           TRY_CAST(printf('%04d-%02d-%02d', y, m, d) AS DATE) IS NULL AS fallback
    FROM date_parts
),
enriched AS (
    SELECT t.order_id, t.customer_id, t.product_id, t.quantity, t.sale_date, t.received_at, t.feed_file, t.line_no,
           p.product_category, p.price, p.supplier_id, p.supplier_name, p.store_id, p.store_name
    FROM typed t
    JOIN pm p ON t.product_id = p.product_id
),
sales AS (
    SELECT e.*,
           pd.full_date,
           pd.fallback,
           CAST(round(e.quantity * e.price, 2) AS DECIMAL(12, 2)) AS revenue
    FROM enriched e
    JOIN parsed_dates pd ON e.sale_date = pd.sale_date
),
suppliers AS (
    SELECT supplier_id, arg_min(supplier_name, (received_at, feed_file, line_no)) AS supplier_name
    FROM sales GROUP BY supplier_id
),
stores AS (
    SELECT store_id, arg_min(store_name, (received_at, feed_file, line_no)) AS store_name
    FROM sales GROUP BY store_id
),
wh AS (
    SELECT s.order_id,
           s.product_id,
           s.customer_id,
           s.quantity,
           s.revenue,
           s.received_at,
           s.feed_file,
           s.line_no,
           s.product_category,
           CAST(round(s.price, 2) AS DECIMAL(10, 2)) AS price,
           s.supplier_id,
           sp.supplier_name,
           s.store_id,
           st.store_name,
           c.gender,
           c.age,
           c.occupation,
           c.city_category,
           c.stay_in_current_city_years,
           coalesce(c.marital_status, 0) AS marital_status,
           s.full_date,
           CAST(year(s.full_date) * 10000 + month(s.full_date) * 100 + day(s.full_date) AS INTEGER) AS date_key,
           CAST(year(s.full_date) AS INTEGER) AS year,
           CAST(month(s.full_date) AS INTEGER) AS month,
           strftime(s.full_date, '%B') AS month_name,
           CAST(quarter(s.full_date) AS INTEGER) AS quarter,
           strftime(s.full_date, '%A') AS weekday,
           CASE WHEN month(s.full_date) IN (12, 1, 2) THEN 'Winter'
                WHEN month(s.full_date) IN (3, 4, 5) THEN 'Spring'
                WHEN month(s.full_date) IN (6, 7, 8) THEN 'Summer'
                ELSE 'Fall' END AS season,
           CASE WHEN strftime(s.full_date, '%A') IN ('Saturday', 'Sunday') THEN 'Weekend' ELSE 'Weekday' END AS day_type
    FROM sales s
    JOIN suppliers sp ON s.supplier_id = sp.supplier_id
    JOIN stores st ON s.store_id = st.store_id
    LEFT JOIN cm c ON s.customer_id = c.customer_id
)
