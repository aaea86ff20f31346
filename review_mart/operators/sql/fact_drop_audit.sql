-- What fact_drop_audit returns, stated in DuckDB SQL over the staging tables.
SELECT reason, count(*) AS nb_lignes, count(DISTINCT review_id) AS nb_avis FROM (
    SELECT r.review_id,
           CASE WHEN NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = r.order_id) THEN 'no_order'
                WHEN NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = r.order_id
                                 AND o.order_purchase_timestamp IS NOT NULL) THEN 'no_purchase_time'
                WHEN NOT EXISTS (SELECT 1 FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
                                 WHERE o.order_id = r.order_id AND o.order_purchase_timestamp IS NOT NULL)
                    THEN 'unknown_customer'
                WHEN NOT EXISTS (SELECT 1 FROM stg_order_items i WHERE i.order_id = r.order_id) THEN 'no_item'
                WHEN NOT EXISTS (SELECT 1 FROM stg_order_items i
                                 JOIN stg_products p ON i.product_id = p.product_id
                                 JOIN stg_sellers s ON i.seller_id = s.seller_id
                                 WHERE i.order_id = r.order_id) THEN 'unknown_product_or_seller'
           END AS reason
    FROM stg_reviews r
) a WHERE reason IS NOT NULL GROUP BY reason ORDER BY reason
