-- What satisfaction_by_region returns, stated in DuckDB SQL over the staging tables.
SELECT c.customer_state AS region_client, CASE WHEN count(review_score) > 0 THEN sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) / 100 END AS note_moyenne, count(DISTINCT review_id) AS nombre_avis
FROM f_avis f JOIN d_client c ON f.client_key = c.client_key
GROUP BY c.customer_state ORDER BY note_moyenne NULLS LAST, region_client NULLS LAST
