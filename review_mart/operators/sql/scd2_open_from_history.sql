-- What scd2_open_from_history returns, stated in DuckDB SQL over the staging tables.
, batch AS (
    SELECT DISTINCT customer_unique_id, customer_id, lower(trim(customer_city, ' ')) AS customer_city, customer_state
    FROM stg_customer_updates WHERE batch_date = DATE '2018-11-01'
),
closed AS (SELECT client_key, customer_unique_id, customer_id, customer_city, customer_state, date_debut,
       CASE WHEN is_current AND customer_id IN (SELECT customer_id FROM batch WHERE customer_id IS NOT NULL) THEN DATE '2018-11-01' ELSE date_fin END AS date_fin,
       CASE WHEN is_current AND customer_id IN (SELECT customer_id FROM batch WHERE customer_id IS NOT NULL) THEN FALSE ELSE is_current END AS is_current
FROM d_client),
latest AS (
    SELECT customer_id, arg_max({'customer_unique_id': customer_unique_id, 'customer_state': customer_state}, client_key) AS v
    FROM closed WHERE NOT is_current GROUP BY customer_id
),
reopened AS (
    SELECT l.v.customer_unique_id AS customer_unique_id, l.customer_id, c.city AS customer_city, l.v.customer_state AS customer_state
    FROM latest l JOIN (SELECT customer_id, min(customer_city) AS city FROM batch WHERE customer_id IS NOT NULL GROUP BY customer_id) c ON l.customer_id = c.customer_id
)
SELECT * FROM closed
UNION ALL
SELECT CAST((SELECT max(client_key) FROM closed) + row_number() OVER (ORDER BY customer_id NULLS LAST) AS BIGINT),
       customer_unique_id, customer_id, customer_city, customer_state, DATE '2018-11-01', CAST(NULL AS DATE), TRUE
FROM reopened
