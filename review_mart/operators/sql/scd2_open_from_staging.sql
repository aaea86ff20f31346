-- What scd2_open_from_staging returns, stated in DuckDB SQL over the staging tables.
, batch AS (
    SELECT DISTINCT customer_unique_id, customer_id, lower(trim(customer_city, ' ')) AS customer_city, customer_state
    FROM stg_customer_updates WHERE batch_date = DATE '2018-11-01'
),
closed AS (SELECT client_key, customer_unique_id, customer_id, customer_city, customer_state, date_debut,
       CASE WHEN is_current AND customer_unique_id IN (SELECT customer_unique_id FROM batch WHERE customer_unique_id IS NOT NULL) THEN DATE '2018-11-01' ELSE date_fin END AS date_fin,
       CASE WHEN is_current AND customer_unique_id IN (SELECT customer_unique_id FROM batch WHERE customer_unique_id IS NOT NULL) THEN FALSE ELSE is_current END AS is_current
FROM d_client),
first_ids AS (
    SELECT customer_unique_id, min(customer_id) AS customer_id FROM stg_customers GROUP BY customer_unique_id
),
source AS (
    SELECT s.customer_unique_id, s.customer_id, min(s.customer_state) AS customer_state
    FROM stg_customers s JOIN first_ids f ON s.customer_unique_id = f.customer_unique_id AND s.customer_id = f.customer_id
    GROUP BY s.customer_unique_id, s.customer_id
),
opened AS (
    SELECT b.customer_unique_id, src.customer_id, b.customer_city, src.customer_state
    FROM (SELECT customer_unique_id, min(customer_city) AS customer_city FROM batch GROUP BY customer_unique_id) b
    JOIN source src ON b.customer_unique_id = src.customer_unique_id
)
SELECT * FROM closed
UNION ALL
SELECT CAST((SELECT max(client_key) FROM closed) + row_number() OVER (ORDER BY customer_unique_id NULLS LAST) AS BIGINT),
       customer_unique_id, customer_id, customer_city, customer_state, DATE '2018-11-01', CAST(NULL AS DATE), TRUE
FROM opened
