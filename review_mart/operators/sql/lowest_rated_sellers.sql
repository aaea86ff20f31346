-- What lowest_rated_sellers returns, stated in DuckDB SQL over the staging tables.
SELECT v.seller_id, v.seller_city, v.seller_state, CASE WHEN count(review_score) > 0 THEN sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) / 100 END AS note_moyenne, count(DISTINCT review_id) AS nombre_avis
FROM f_avis f JOIN d_vendeur v ON f.vendeur_key = v.vendeur_key
GROUP BY v.seller_id, v.seller_city, v.seller_state
HAVING count(DISTINCT review_id) >= 10
ORDER BY note_moyenne NULLS LAST, seller_id NULLS LAST, seller_city NULLS LAST, seller_state NULLS LAST
LIMIT 10
