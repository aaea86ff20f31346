-- What delivery_status_by_category returns, stated in DuckDB SQL over the staging tables.
SELECT p.product_category_name_english AS categorie_produit, CASE WHEN delivery_delay_days > 0 THEN 'Livraison en retard' WHEN delivery_delay_days = 0 THEN 'Livraison à temps'
            WHEN delivery_delay_days < 0 THEN 'Livraison en avance' ELSE 'Date livraison inconnue' END AS statut_livraison, CASE WHEN count(review_score) > 0 THEN sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) / 100 END AS note_moyenne, count(DISTINCT review_id) AS nombre_avis
FROM f_avis f JOIN d_produit p ON f.produit_key = p.produit_key
GROUP BY 1, 2 ORDER BY categorie_produit NULLS LAST, note_moyenne NULLS LAST, statut_livraison
