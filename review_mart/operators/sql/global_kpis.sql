-- What global_kpis returns, stated in DuckDB SQL over the staging tables.
SELECT count(*) AS nb_lignes_faits, count(DISTINCT review_id) AS nb_avis_distincts,
       CASE WHEN count(review_score) > 0 THEN sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) / 100 END AS note_moyenne,
       CASE WHEN count(*) > 0 THEN sign(100 * sum(is_positive_review)) * ((200 * abs(100 * sum(is_positive_review)) + count(*)) // (2 * count(*))) / 100 END AS taux_avis_positifs,
       CASE WHEN count(*) > 0 THEN sign(100 * sum(is_negative_review)) * ((200 * abs(100 * sum(is_negative_review)) + count(*)) // (2 * count(*))) / 100 END AS taux_avis_negatifs,
       CASE WHEN count(delivery_delay_days) > 0 THEN sign(sum(delivery_delay_days)) * ((200 * abs(sum(delivery_delay_days)) + count(delivery_delay_days)) // (2 * count(delivery_delay_days))) / 100 END AS retard_moyen_livraison
FROM f_avis
