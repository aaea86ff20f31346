-- What length_check returns, stated in DuckDB SQL over the staging tables.
SELECT 'D_CLIENT' AS table_name, 'customer_unique_id' AS column_name, CAST(50 AS INT) AS max_length, (SELECT count(*) FROM d_client WHERE length(rtrim(customer_unique_id, ' ')) > 50) AS nb_trop_longs
UNION ALL
SELECT 'D_CLIENT' AS table_name, 'customer_id' AS column_name, CAST(50 AS INT) AS max_length, (SELECT count(*) FROM d_client WHERE length(rtrim(customer_id, ' ')) > 50) AS nb_trop_longs
UNION ALL
SELECT 'D_CLIENT' AS table_name, 'customer_city' AS column_name, CAST(100 AS INT) AS max_length, (SELECT count(*) FROM d_client WHERE length(rtrim(customer_city, ' ')) > 100) AS nb_trop_longs
UNION ALL
SELECT 'D_CLIENT' AS table_name, 'customer_state' AS column_name, CAST(10 AS INT) AS max_length, (SELECT count(*) FROM d_client WHERE length(rtrim(customer_state, ' ')) > 10) AS nb_trop_longs
UNION ALL
SELECT 'D_PRODUIT' AS table_name, 'product_id' AS column_name, CAST(50 AS INT) AS max_length, (SELECT count(*) FROM d_produit WHERE length(rtrim(product_id, ' ')) > 50) AS nb_trop_longs
UNION ALL
SELECT 'D_PRODUIT' AS table_name, 'product_category_name' AS column_name, CAST(100 AS INT) AS max_length, (SELECT count(*) FROM d_produit WHERE length(rtrim(product_category_name, ' ')) > 100) AS nb_trop_longs
UNION ALL
SELECT 'D_VENDEUR' AS table_name, 'seller_id' AS column_name, CAST(50 AS INT) AS max_length, (SELECT count(*) FROM d_vendeur WHERE length(rtrim(seller_id, ' ')) > 50) AS nb_trop_longs
UNION ALL
SELECT 'D_VENDEUR' AS table_name, 'seller_city' AS column_name, CAST(100 AS INT) AS max_length, (SELECT count(*) FROM d_vendeur WHERE length(rtrim(seller_city, ' ')) > 100) AS nb_trop_longs
UNION ALL
SELECT 'D_VENDEUR' AS table_name, 'seller_state' AS column_name, CAST(10 AS INT) AS max_length, (SELECT count(*) FROM d_vendeur WHERE length(rtrim(seller_state, ' ')) > 10) AS nb_trop_longs
UNION ALL
SELECT 'D_COMMANDE' AS table_name, 'order_id' AS column_name, CAST(50 AS INT) AS max_length, (SELECT count(*) FROM d_commande WHERE length(rtrim(order_id, ' ')) > 50) AS nb_trop_longs
UNION ALL
SELECT 'D_COMMANDE' AS table_name, 'order_status' AS column_name, CAST(50 AS INT) AS max_length, (SELECT count(*) FROM d_commande WHERE length(rtrim(order_status, ' ')) > 50) AS nb_trop_longs
UNION ALL
SELECT 'F_AVIS' AS table_name, 'review_id' AS column_name, CAST(50 AS INT) AS max_length, (SELECT count(*) FROM f_avis WHERE length(rtrim(review_id, ' ')) > 50) AS nb_trop_longs
UNION ALL
SELECT 'F_AVIS' AS table_name, 'order_id' AS column_name, CAST(50 AS INT) AS max_length, (SELECT count(*) FROM f_avis WHERE length(rtrim(order_id, ' ')) > 50) AS nb_trop_longs
