-- What staging_duplicate_report returns, stated in DuckDB SQL over the staging tables.
SELECT 'stg_customers' AS table_name, (SELECT count(*) FROM stg_customers) AS nb_lignes,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_customers) d) AS nb_distinct,
       (SELECT count(DISTINCT customer_id) FROM stg_customers) AS nb_ids,
       (SELECT count(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM stg_customers) d WHERE customer_id IS NOT NULL
                             GROUP BY customer_id HAVING count(*) > 1) x) AS nb_ids_conflicting
UNION ALL
SELECT 'stg_products' AS table_name, (SELECT count(*) FROM stg_products) AS nb_lignes,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_products) d) AS nb_distinct,
       (SELECT count(DISTINCT product_id) FROM stg_products) AS nb_ids,
       (SELECT count(*) FROM (SELECT product_id FROM (SELECT DISTINCT * FROM stg_products) d WHERE product_id IS NOT NULL
                             GROUP BY product_id HAVING count(*) > 1) x) AS nb_ids_conflicting
UNION ALL
SELECT 'stg_category_translation' AS table_name, (SELECT count(*) FROM stg_category_translation) AS nb_lignes,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_category_translation) d) AS nb_distinct,
       (SELECT count(DISTINCT product_category_name) FROM stg_category_translation) AS nb_ids,
       (SELECT count(*) FROM (SELECT product_category_name FROM (SELECT DISTINCT * FROM stg_category_translation) d WHERE product_category_name IS NOT NULL
                             GROUP BY product_category_name HAVING count(*) > 1) x) AS nb_ids_conflicting
UNION ALL
SELECT 'stg_sellers' AS table_name, (SELECT count(*) FROM stg_sellers) AS nb_lignes,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_sellers) d) AS nb_distinct,
       (SELECT count(DISTINCT seller_id) FROM stg_sellers) AS nb_ids,
       (SELECT count(*) FROM (SELECT seller_id FROM (SELECT DISTINCT * FROM stg_sellers) d WHERE seller_id IS NOT NULL
                             GROUP BY seller_id HAVING count(*) > 1) x) AS nb_ids_conflicting
UNION ALL
SELECT 'stg_orders' AS table_name, (SELECT count(*) FROM stg_orders) AS nb_lignes,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_orders) d) AS nb_distinct,
       (SELECT count(DISTINCT order_id) FROM stg_orders) AS nb_ids,
       (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM stg_orders) d WHERE order_id IS NOT NULL
                             GROUP BY order_id HAVING count(*) > 1) x) AS nb_ids_conflicting
UNION ALL
SELECT 'stg_order_items' AS table_name, (SELECT count(*) FROM stg_order_items) AS nb_lignes,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_order_items) d) AS nb_distinct,
       (SELECT count(DISTINCT order_id) FROM stg_order_items) AS nb_ids,
       (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM stg_order_items) d WHERE order_id IS NOT NULL
                             GROUP BY order_id HAVING count(*) > 1) x) AS nb_ids_conflicting
UNION ALL
SELECT 'stg_reviews' AS table_name, (SELECT count(*) FROM stg_reviews) AS nb_lignes,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_reviews) d) AS nb_distinct,
       (SELECT count(DISTINCT review_id) FROM stg_reviews) AS nb_ids,
       (SELECT count(*) FROM (SELECT review_id FROM (SELECT DISTINCT * FROM stg_reviews) d WHERE review_id IS NOT NULL
                             GROUP BY review_id HAVING count(*) > 1) x) AS nb_ids_conflicting
UNION ALL
SELECT 'stg_customer_updates' AS table_name, (SELECT count(*) FROM stg_customer_updates) AS nb_lignes,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_customer_updates) d) AS nb_distinct,
       (SELECT count(DISTINCT customer_id) FROM stg_customer_updates) AS nb_ids,
       (SELECT count(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM stg_customer_updates) d WHERE customer_id IS NOT NULL
                             GROUP BY customer_id HAVING count(*) > 1) x) AS nb_ids_conflicting
