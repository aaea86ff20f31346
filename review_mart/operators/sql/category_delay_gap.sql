-- What category_delay_gap returns, stated in DuckDB SQL over the staging tables.
SELECT categorie_produit, note_retard, nombre_avis_retard, note_en_avance, nombre_avis_en_avance,
       round(note_en_avance - note_retard, 2) AS ecart
FROM (
    SELECT p.product_category_name_english AS categorie_produit,
           CASE WHEN count(review_score) FILTER (WHERE delivery_delay_days > 0) > 0 THEN sign(sum(review_score) FILTER (WHERE delivery_delay_days > 0)) * ((200 * abs(sum(review_score) FILTER (WHERE delivery_delay_days > 0)) + count(review_score) FILTER (WHERE delivery_delay_days > 0)) // (2 * count(review_score) FILTER (WHERE delivery_delay_days > 0))) / 100 END AS note_retard,
           count(DISTINCT review_id) FILTER (WHERE delivery_delay_days > 0) AS nombre_avis_retard,
           CASE WHEN count(review_score) FILTER (WHERE delivery_delay_days < 0) > 0 THEN sign(sum(review_score) FILTER (WHERE delivery_delay_days < 0)) * ((200 * abs(sum(review_score) FILTER (WHERE delivery_delay_days < 0)) + count(review_score) FILTER (WHERE delivery_delay_days < 0)) // (2 * count(review_score) FILTER (WHERE delivery_delay_days < 0))) / 100 END AS note_en_avance,
           count(DISTINCT review_id) FILTER (WHERE delivery_delay_days < 0) AS nombre_avis_en_avance
    FROM f_avis f JOIN d_produit p ON f.produit_key = p.produit_key
    GROUP BY 1
) g
WHERE nombre_avis_retard >= 20 AND nombre_avis_en_avance >= 20
ORDER BY ecart DESC NULLS LAST, categorie_produit NULLS LAST
