-- What satisfaction_by_comment returns, stated in DuckDB SQL over the staging tables.
SELECT CASE WHEN has_comment = 1 THEN 'Avec commentaire' ELSE 'Sans commentaire' END AS type_avis, CASE WHEN count(review_score) > 0 THEN sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) / 100 END AS note_moyenne, count(DISTINCT review_id) AS nombre_avis,
       CASE WHEN count(comment_length) > 0 THEN sign(sum(comment_length)) * ((200 * abs(sum(comment_length)) + count(comment_length)) // (2 * count(comment_length))) / 100 END AS longueur_moyenne_commentaire
FROM f_avis GROUP BY 1 ORDER BY note_moyenne NULLS LAST, type_avis
