-- What days_to_review_histogram returns, stated in DuckDB SQL over the staging tables.
SELECT days_to_review, count(*) AS nb_lignes, CASE WHEN count(review_score) > 0 THEN sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) / 100 END AS note_moyenne, count(DISTINCT review_id) AS nombre_avis
FROM f_avis GROUP BY days_to_review ORDER BY days_to_review NULLS LAST
