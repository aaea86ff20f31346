-- What scd2_demo_change returns, stated in DuckDB SQL over the staging tables.
, picked AS (
    SELECT customer_id FROM d_client WHERE is_current AND date_fin IS NULL ORDER BY client_key LIMIT 1
)
SELECT client_key, customer_unique_id, customer_id, customer_city, customer_state, date_debut,
       CASE WHEN is_current THEN DATE '2018-11-01' ELSE date_fin END AS date_fin, FALSE AS is_current
FROM d_client WHERE customer_id IN (SELECT customer_id FROM picked)
UNION ALL
SELECT CAST((SELECT max(client_key) FROM d_client) + 1 AS BIGINT), customer_unique_id, customer_id, 'rio de janeiro',
       customer_state, DATE '2018-11-01', CAST(NULL AS DATE), TRUE
FROM (SELECT * FROM d_client WHERE customer_id IN (SELECT customer_id FROM picked) ORDER BY client_key DESC LIMIT 1) newest
ORDER BY client_key
