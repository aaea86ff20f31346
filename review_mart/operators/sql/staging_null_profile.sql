-- What staging_null_profile returns, stated in DuckDB SQL over the staging tables.
SELECT 'stg_customers' AS table_name, 'customer_id' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE customer_id IS NULL) AS nb_null, CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND trim(customer_id, ' ') = '') AS BIGINT) AS nb_blank FROM stg_customers
UNION ALL
SELECT 'stg_customers' AS table_name, 'customer_unique_id' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE customer_unique_id IS NULL) AS nb_null, CAST(count(*) FILTER (WHERE customer_unique_id IS NOT NULL AND trim(customer_unique_id, ' ') = '') AS BIGINT) AS nb_blank FROM stg_customers
UNION ALL
SELECT 'stg_customers' AS table_name, 'customer_zip_code_prefix' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS nb_null, CAST(count(*) FILTER (WHERE customer_zip_code_prefix IS NOT NULL AND trim(customer_zip_code_prefix, ' ') = '') AS BIGINT) AS nb_blank FROM stg_customers
UNION ALL
SELECT 'stg_customers' AS table_name, 'customer_city' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE customer_city IS NULL) AS nb_null, CAST(count(*) FILTER (WHERE customer_city IS NOT NULL AND trim(customer_city, ' ') = '') AS BIGINT) AS nb_blank FROM stg_customers
UNION ALL
SELECT 'stg_customers' AS table_name, 'customer_state' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE customer_state IS NULL) AS nb_null, CAST(count(*) FILTER (WHERE customer_state IS NOT NULL AND trim(customer_state, ' ') = '') AS BIGINT) AS nb_blank FROM stg_customers
UNION ALL
SELECT 'stg_products' AS table_name, 'product_id' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE product_id IS NULL) AS nb_null, CAST(count(*) FILTER (WHERE product_id IS NOT NULL AND trim(product_id, ' ') = '') AS BIGINT) AS nb_blank FROM stg_products
UNION ALL
SELECT 'stg_products' AS table_name, 'product_category_name' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE product_category_name IS NULL) AS nb_null, CAST(count(*) FILTER (WHERE product_category_name IS NOT NULL AND trim(product_category_name, ' ') = '') AS BIGINT) AS nb_blank FROM stg_products
UNION ALL
SELECT 'stg_products' AS table_name, 'product_photos_qty' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE product_photos_qty IS NULL) AS nb_null, CAST(0 AS BIGINT) AS nb_blank FROM stg_products
UNION ALL
SELECT 'stg_products' AS table_name, 'product_weight_g' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE product_weight_g IS NULL) AS nb_null, CAST(0 AS BIGINT) AS nb_blank FROM stg_products
UNION ALL
SELECT 'stg_products' AS table_name, 'product_length_cm' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE product_length_cm IS NULL) AS nb_null, CAST(0 AS BIGINT) AS nb_blank FROM stg_products
UNION ALL
SELECT 'stg_products' AS table_name, 'product_height_cm' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE product_height_cm IS NULL) AS nb_null, CAST(0 AS BIGINT) AS nb_blank FROM stg_products
UNION ALL
SELECT 'stg_products' AS table_name, 'product_width_cm' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE product_width_cm IS NULL) AS nb_null, CAST(0 AS BIGINT) AS nb_blank FROM stg_products
UNION ALL
SELECT 'stg_category_translation' AS table_name, 'product_category_name' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE product_category_name IS NULL) AS nb_null, CAST(count(*) FILTER (WHERE product_category_name IS NOT NULL AND trim(product_category_name, ' ') = '') AS BIGINT) AS nb_blank FROM stg_category_translation
UNION ALL
SELECT 'stg_category_translation' AS table_name, 'product_category_name_english' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE product_category_name_english IS NULL) AS nb_null, CAST(count(*) FILTER (WHERE product_category_name_english IS NOT NULL AND trim(product_category_name_english, ' ') = '') AS BIGINT) AS nb_blank FROM stg_category_translation
UNION ALL
SELECT 'stg_sellers' AS table_name, 'seller_id' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE seller_id IS NULL) AS nb_null, CAST(count(*) FILTER (WHERE seller_id IS NOT NULL AND trim(seller_id, ' ') = '') AS BIGINT) AS nb_blank FROM stg_sellers
UNION ALL
SELECT 'stg_sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) AS nb_null, CAST(count(*) FILTER (WHERE seller_zip_code_prefix IS NOT NULL AND trim(seller_zip_code_prefix, ' ') = '') AS BIGINT) AS nb_blank FROM stg_sellers
UNION ALL
SELECT 'stg_sellers' AS table_name, 'seller_city' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE seller_city IS NULL) AS nb_null, CAST(count(*) FILTER (WHERE seller_city IS NOT NULL AND trim(seller_city, ' ') = '') AS BIGINT) AS nb_blank FROM stg_sellers
UNION ALL
SELECT 'stg_sellers' AS table_name, 'seller_state' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE seller_state IS NULL) AS nb_null, CAST(count(*) FILTER (WHERE seller_state IS NOT NULL AND trim(seller_state, ' ') = '') AS BIGINT) AS nb_blank FROM stg_sellers
UNION ALL
SELECT 'stg_orders' AS table_name, 'order_id' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE order_id IS NULL) AS nb_null, CAST(count(*) FILTER (WHERE order_id IS NOT NULL AND trim(order_id, ' ') = '') AS BIGINT) AS nb_blank FROM stg_orders
UNION ALL
SELECT 'stg_orders' AS table_name, 'customer_id' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE customer_id IS NULL) AS nb_null, CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND trim(customer_id, ' ') = '') AS BIGINT) AS nb_blank FROM stg_orders
UNION ALL
SELECT 'stg_orders' AS table_name, 'order_status' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE order_status IS NULL) AS nb_null, CAST(count(*) FILTER (WHERE order_status IS NOT NULL AND trim(order_status, ' ') = '') AS BIGINT) AS nb_blank FROM stg_orders
UNION ALL
SELECT 'stg_orders' AS table_name, 'order_purchase_timestamp' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS nb_null, CAST(0 AS BIGINT) AS nb_blank FROM stg_orders
UNION ALL
SELECT 'stg_orders' AS table_name, 'order_approved_at' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE order_approved_at IS NULL) AS nb_null, CAST(0 AS BIGINT) AS nb_blank FROM stg_orders
UNION ALL
SELECT 'stg_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS nb_null, CAST(0 AS BIGINT) AS nb_blank FROM stg_orders
UNION ALL
SELECT 'stg_orders' AS table_name, 'order_delivered_customer_date' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS nb_null, CAST(0 AS BIGINT) AS nb_blank FROM stg_orders
UNION ALL
SELECT 'stg_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS nb_null, CAST(0 AS BIGINT) AS nb_blank FROM stg_orders
UNION ALL
SELECT 'stg_order_items' AS table_name, 'order_id' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE order_id IS NULL) AS nb_null, CAST(count(*) FILTER (WHERE order_id IS NOT NULL AND trim(order_id, ' ') = '') AS BIGINT) AS nb_blank FROM stg_order_items
UNION ALL
SELECT 'stg_order_items' AS table_name, 'order_item_id' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE order_item_id IS NULL) AS nb_null, CAST(0 AS BIGINT) AS nb_blank FROM stg_order_items
UNION ALL
SELECT 'stg_order_items' AS table_name, 'product_id' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE product_id IS NULL) AS nb_null, CAST(count(*) FILTER (WHERE product_id IS NOT NULL AND trim(product_id, ' ') = '') AS BIGINT) AS nb_blank FROM stg_order_items
UNION ALL
SELECT 'stg_order_items' AS table_name, 'seller_id' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE seller_id IS NULL) AS nb_null, CAST(count(*) FILTER (WHERE seller_id IS NOT NULL AND trim(seller_id, ' ') = '') AS BIGINT) AS nb_blank FROM stg_order_items
UNION ALL
SELECT 'stg_order_items' AS table_name, 'shipping_limit_date' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE shipping_limit_date IS NULL) AS nb_null, CAST(0 AS BIGINT) AS nb_blank FROM stg_order_items
UNION ALL
SELECT 'stg_order_items' AS table_name, 'price' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE price IS NULL) AS nb_null, CAST(0 AS BIGINT) AS nb_blank FROM stg_order_items
UNION ALL
SELECT 'stg_order_items' AS table_name, 'freight_value' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE freight_value IS NULL) AS nb_null, CAST(0 AS BIGINT) AS nb_blank FROM stg_order_items
UNION ALL
SELECT 'stg_reviews' AS table_name, 'review_id' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE review_id IS NULL) AS nb_null, CAST(count(*) FILTER (WHERE review_id IS NOT NULL AND trim(review_id, ' ') = '') AS BIGINT) AS nb_blank FROM stg_reviews
UNION ALL
SELECT 'stg_reviews' AS table_name, 'order_id' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE order_id IS NULL) AS nb_null, CAST(count(*) FILTER (WHERE order_id IS NOT NULL AND trim(order_id, ' ') = '') AS BIGINT) AS nb_blank FROM stg_reviews
UNION ALL
SELECT 'stg_reviews' AS table_name, 'review_score' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE review_score IS NULL) AS nb_null, CAST(0 AS BIGINT) AS nb_blank FROM stg_reviews
UNION ALL
SELECT 'stg_reviews' AS table_name, 'review_comment_title' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE review_comment_title IS NULL) AS nb_null, CAST(count(*) FILTER (WHERE review_comment_title IS NOT NULL AND trim(review_comment_title, ' ') = '') AS BIGINT) AS nb_blank FROM stg_reviews
UNION ALL
SELECT 'stg_reviews' AS table_name, 'review_comment_message' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE review_comment_message IS NULL) AS nb_null, CAST(count(*) FILTER (WHERE review_comment_message IS NOT NULL AND trim(review_comment_message, ' ') = '') AS BIGINT) AS nb_blank FROM stg_reviews
UNION ALL
SELECT 'stg_reviews' AS table_name, 'review_creation_date' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE review_creation_date IS NULL) AS nb_null, CAST(0 AS BIGINT) AS nb_blank FROM stg_reviews
UNION ALL
SELECT 'stg_reviews' AS table_name, 'review_answer_timestamp' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE review_answer_timestamp IS NULL) AS nb_null, CAST(0 AS BIGINT) AS nb_blank FROM stg_reviews
UNION ALL
SELECT 'stg_customer_updates' AS table_name, 'customer_id' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE customer_id IS NULL) AS nb_null, CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND trim(customer_id, ' ') = '') AS BIGINT) AS nb_blank FROM stg_customer_updates
UNION ALL
SELECT 'stg_customer_updates' AS table_name, 'customer_unique_id' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE customer_unique_id IS NULL) AS nb_null, CAST(count(*) FILTER (WHERE customer_unique_id IS NOT NULL AND trim(customer_unique_id, ' ') = '') AS BIGINT) AS nb_blank FROM stg_customer_updates
UNION ALL
SELECT 'stg_customer_updates' AS table_name, 'customer_zip_code_prefix' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS nb_null, CAST(count(*) FILTER (WHERE customer_zip_code_prefix IS NOT NULL AND trim(customer_zip_code_prefix, ' ') = '') AS BIGINT) AS nb_blank FROM stg_customer_updates
UNION ALL
SELECT 'stg_customer_updates' AS table_name, 'customer_city' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE customer_city IS NULL) AS nb_null, CAST(count(*) FILTER (WHERE customer_city IS NOT NULL AND trim(customer_city, ' ') = '') AS BIGINT) AS nb_blank FROM stg_customer_updates
UNION ALL
SELECT 'stg_customer_updates' AS table_name, 'customer_state' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE customer_state IS NULL) AS nb_null, CAST(count(*) FILTER (WHERE customer_state IS NOT NULL AND trim(customer_state, ' ') = '') AS BIGINT) AS nb_blank FROM stg_customer_updates
UNION ALL
SELECT 'stg_customer_updates' AS table_name, 'batch_date' AS column_name, count(*) AS nb_lignes, count(*) FILTER (WHERE batch_date IS NULL) AS nb_null, CAST(0 AS BIGINT) AS nb_blank FROM stg_customer_updates
