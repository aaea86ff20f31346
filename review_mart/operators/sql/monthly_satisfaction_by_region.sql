-- What monthly_satisfaction_by_region returns, stated in DuckDB SQL over the staging tables.
SELECT t.year, t.month, c.customer_state AS region_client, CASE WHEN count(review_score) > 0 THEN sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) / 100 END AS note_moyenne, count(DISTINCT review_id) AS nombre_avis
FROM f_avis f JOIN d_temps t ON f.time_key = t.time_key JOIN d_client c ON f.client_key = c.client_key
GROUP BY 1, 2, 3 ORDER BY year, month, region_client NULLS LAST
