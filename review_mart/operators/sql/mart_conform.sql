-- What mart_conform returns, stated in DuckDB SQL over the staging tables.
SELECT CAST(NULL AS BIGINT) AS produit_key, product_id, product_category_name, product_weight_g,
       product_length_cm, product_height_cm, product_width_cm,
       CAST(NULL AS VARCHAR) AS product_category_name_english
FROM stg_products
