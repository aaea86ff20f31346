-- Kaplan-Meier curve of delivery times per customer state.
, per_order AS (
    SELECT order_id, min(CAST(order_purchase_timestamp AS DATE)) AS bought, min(CAST(order_delivered_customer_date AS DATE)) AS got
    FROM stg_orders GROUP BY order_id
), regions AS (
    SELECT DISTINCT o.order_id, c.customer_state FROM stg_orders o JOIN stg_customers c USING (customer_id)
), waits AS (
    SELECT customer_state AS region_client, got IS NOT NULL AS delivered,
           coalesce(got, (SELECT max(greatest(CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE))) FROM stg_orders)) - bought AS jours
    FROM per_order LEFT JOIN regions USING (order_id)
    WHERE bought IS NOT NULL AND (got IS NULL OR got >= bought)
), days AS (
    SELECT region_client, jours, count(*) AS nb_livrees,
           (SELECT count(*) FROM waits w WHERE w.region_client IS NOT DISTINCT FROM d.region_client AND w.jours >= d.jours) AS en_attente
    FROM waits d WHERE delivered GROUP BY region_client, jours
)
SELECT region_client, CAST(jours AS INT) AS jours, nb_livrees, en_attente,
       (SELECT product(1 - e.nb_livrees / e.en_attente) FROM days e WHERE e.region_client IS NOT DISTINCT FROM d.region_client AND e.jours <= d.jours) AS part_non_livree
FROM days d
