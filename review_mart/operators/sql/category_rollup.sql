-- What category_rollup returns, stated in DuckDB SQL over the staging tables.
SELECT * FROM (
    SELECT p.product_category_name_english AS categorie_produit, CASE WHEN count(review_score) > 0 THEN sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) / 100 END AS note_moyenne, count(DISTINCT review_id) AS nombre_avis
    FROM f_avis f JOIN d_produit p ON f.produit_key = p.produit_key
    GROUP BY p.product_category_name_english
    UNION ALL
    SELECT 'TOTAL_GENERAL', CASE WHEN count(review_score) > 0 THEN sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) / 100 END AS note_moyenne, count(DISTINCT review_id) AS nombre_avis FROM f_avis
) x ORDER BY categorie_produit NULLS LAST
