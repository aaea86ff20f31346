-- What scd2_close returns, stated in DuckDB SQL over the staging tables.
, batch AS (
    SELECT DISTINCT customer_unique_id, customer_id, lower(trim(customer_city, ' ')) AS customer_city, customer_state
    FROM stg_customer_updates WHERE batch_date = DATE '2018-11-01'
)
SELECT client_key, customer_unique_id, customer_id, customer_city, customer_state, date_debut,
       CASE WHEN is_current AND customer_unique_id IN (SELECT customer_unique_id FROM batch WHERE customer_unique_id IS NOT NULL) THEN DATE '2018-11-01' ELSE date_fin END AS date_fin,
       CASE WHEN is_current AND customer_unique_id IN (SELECT customer_unique_id FROM batch WHERE customer_unique_id IS NOT NULL) THEN FALSE ELSE is_current END AS is_current
FROM d_client
