-- What staging_ingest returns for Parquet extracts (values already typed), in DuckDB SQL.
SELECT 'stg_customers' AS table_name, count(*) AS rows_read, count(customer_id) AS rows_loaded, count(*) - count(customer_id) AS rows_quarantined FROM stg_customers
UNION ALL
SELECT 'stg_products' AS table_name, count(*) AS rows_read, count(product_id) AS rows_loaded, count(*) - count(product_id) AS rows_quarantined FROM stg_products
UNION ALL
SELECT 'stg_category_translation' AS table_name, count(*) AS rows_read, count(product_category_name) AS rows_loaded, count(*) - count(product_category_name) AS rows_quarantined FROM stg_category_translation
UNION ALL
SELECT 'stg_sellers' AS table_name, count(*) AS rows_read, count(seller_id) AS rows_loaded, count(*) - count(seller_id) AS rows_quarantined FROM stg_sellers
UNION ALL
SELECT 'stg_orders' AS table_name, count(*) AS rows_read, count(order_id) AS rows_loaded, count(*) - count(order_id) AS rows_quarantined FROM stg_orders
UNION ALL
SELECT 'stg_order_items' AS table_name, count(*) AS rows_read, count(order_id) AS rows_loaded, count(*) - count(order_id) AS rows_quarantined FROM stg_order_items
UNION ALL
SELECT 'stg_reviews' AS table_name, count(*) AS rows_read, count(review_id) AS rows_loaded, count(*) - count(review_id) AS rows_quarantined FROM stg_reviews
UNION ALL
SELECT 'stg_customer_updates' AS table_name, count(*) AS rows_read, count(customer_id) AS rows_loaded, count(*) - count(customer_id) AS rows_quarantined FROM stg_customer_updates
