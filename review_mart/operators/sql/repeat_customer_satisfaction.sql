-- What repeat_customer_satisfaction returns, stated in DuckDB SQL over the staging tables.
, rows AS (
    SELECT f.review_id, f.review_score, f.order_id, c.customer_unique_id
    FROM f_avis f JOIN d_client c ON f.client_key = c.client_key
),
people AS (SELECT customer_unique_id, count(DISTINCT order_id) AS n FROM rows GROUP BY customer_unique_id)
SELECT CASE WHEN p.n > 1 THEN 'Plusieurs commandes' ELSE 'Une commande' END AS type_client, CASE WHEN count(review_score) > 0 THEN sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) / 100 END AS note_moyenne, count(DISTINCT review_id) AS nombre_avis,
       count(DISTINCT r.customer_unique_id) AS nb_clients
FROM rows r JOIN people p ON r.customer_unique_id = p.customer_unique_id
GROUP BY 1 ORDER BY note_moyenne NULLS LAST, type_client
