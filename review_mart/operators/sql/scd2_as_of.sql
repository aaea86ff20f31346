-- What scd2_as_of returns (versions valid on 2019-01-15), stated in DuckDB SQL over the staging tables.
, batches AS (
    SELECT batch_date, row_number() OVER (ORDER BY batch_date) AS k
    FROM (SELECT DISTINCT batch_date FROM stg_customer_updates) b
),
changes AS (
    SELECT DISTINCT b.k, b.batch_date, u.customer_unique_id, u.customer_id,
           lower(trim(u.customer_city, ' ')) AS customer_city, u.customer_state
    FROM stg_customer_updates u JOIN batches b ON u.batch_date = b.batch_date
    WHERE u.customer_id IS NOT NULL
),
-- One record per batch and customer id; ids with two different records in a batch are conflicts and skipped.
records AS (
    SELECT k, batch_date, customer_id, min(customer_unique_id) AS customer_unique_id,
           min(customer_city) AS customer_city, min(customer_state) AS customer_state
    FROM changes GROUP BY k, batch_date, customer_id HAVING count(*) = 1
),
flagged AS (
    SELECT r.*,
           NOT EXISTS (SELECT 1 FROM d_client i WHERE i.customer_id = r.customer_id
                       AND i.customer_city IS NOT DISTINCT FROM r.customer_city
                       AND i.customer_state IS NOT DISTINCT FROM r.customer_state) AS differs_from_load,
           lag(customer_city) OVER (PARTITION BY customer_id ORDER BY k) AS prev_city,
           lag(customer_state) OVER (PARTITION BY customer_id ORDER BY k) AS prev_state
    FROM records r
),
-- The first batch that changes a customer is the first record matching none of its loaded versions;
-- after it, a record applies exactly when it differs from the customer's previous record.
first_applied AS (SELECT customer_id, min(k) AS k0 FROM flagged WHERE differs_from_load GROUP BY customer_id),
applied AS (
    SELECT f.* FROM flagged f JOIN first_applied a ON f.customer_id = a.customer_id
    WHERE f.k = a.k0
       OR (f.k > a.k0 AND (f.customer_city IS DISTINCT FROM f.prev_city OR f.customer_state IS DISTINCT FROM f.prev_state))
),
loaded_rows AS (SELECT max(client_key) AS top FROM d_client),
replayed AS (
    SELECT d.client_key, d.customer_unique_id, d.customer_id, d.customer_city, d.customer_state, d.date_debut,
           CASE WHEN d.is_current AND fa.k0 IS NOT NULL THEN (SELECT batch_date FROM batches WHERE k = fa.k0)
                ELSE d.date_fin END AS date_fin,
           CASE WHEN fa.k0 IS NOT NULL THEN FALSE ELSE d.is_current END AS is_current
    FROM d_client d LEFT JOIN first_applied fa ON d.customer_id = fa.customer_id
    UNION ALL
    SELECT CAST((SELECT top FROM loaded_rows) + row_number() OVER (ORDER BY k, customer_id) AS BIGINT),
           customer_unique_id, customer_id, customer_city, customer_state, batch_date,
           lead(batch_date) OVER (PARTITION BY customer_id ORDER BY k),
           lead(batch_date) OVER (PARTITION BY customer_id ORDER BY k) IS NULL
    FROM applied
)
SELECT * FROM replayed
WHERE date_debut <= DATE '2019-01-15' AND (date_fin IS NULL OR DATE '2019-01-15' < date_fin)
