-- What scd2_apply returns, stated in DuckDB SQL over the staging tables.
, batch AS (
    SELECT DISTINCT customer_unique_id, customer_id, lower(trim(customer_city, ' ')) AS customer_city, customer_state
    FROM stg_customer_updates WHERE batch_date = DATE '2018-11-01'
),
per_id AS (
    SELECT customer_id, count(*) AS versions, min({'customer_unique_id': customer_unique_id, 'customer_id': customer_id,
           'customer_city': customer_city, 'customer_state': customer_state}) AS ch
    FROM batch WHERE customer_id IS NOT NULL GROUP BY customer_id
),
kinds AS (
    SELECT p.customer_id, p.ch,
           CASE WHEN p.versions > 1 THEN 'conflict'
                WHEN NOT EXISTS (SELECT 1 FROM d_client c WHERE c.customer_id = p.customer_id AND c.is_current) THEN 'new'
                WHEN EXISTS (SELECT 1 FROM d_client c WHERE c.customer_id = p.customer_id AND c.is_current
                             AND c.customer_city IS NOT DISTINCT FROM p.ch.customer_city
                             AND c.customer_state IS NOT DISTINCT FROM p.ch.customer_state) THEN 'unchanged'
                ELSE 'changed' END AS change_kind
    FROM per_id p
),
applied AS (
    SELECT client_key, customer_unique_id, customer_id, customer_city, customer_state, date_debut,
           CASE WHEN is_current AND customer_id IN (SELECT customer_id FROM kinds WHERE change_kind = 'changed')
                THEN DATE '2018-11-01' ELSE date_fin END AS date_fin,
           CASE WHEN is_current AND customer_id IN (SELECT customer_id FROM kinds WHERE change_kind = 'changed')
                THEN FALSE ELSE is_current END AS is_current
    FROM d_client
    UNION ALL
    SELECT CAST((SELECT max(client_key) FROM d_client) + row_number() OVER (ORDER BY customer_id NULLS LAST) AS BIGINT),
           ch.customer_unique_id, customer_id, ch.customer_city, ch.customer_state, DATE '2018-11-01', CAST(NULL AS DATE), TRUE
    FROM kinds WHERE change_kind IN ('changed', 'new')
)
SELECT * FROM applied
