-- What fact_summary returns, stated in DuckDB SQL over the staging tables.
SELECT count(*) AS nb_lignes_faits, count(DISTINCT review_id) AS nb_avis_distincts,
       CASE WHEN count(review_score) > 0 THEN sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) / 100 END AS note_moyenne
FROM f_avis
