-- What region_category_cube returns, stated in DuckDB SQL over the staging tables.
SELECT c.customer_state AS region_client, p.product_category_name_english AS categorie_produit,
       FALSE AS all_regions, FALSE AS all_categories, CASE WHEN count(review_score) > 0 THEN sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) / 100 END AS note_moyenne, count(DISTINCT review_id) AS nombre_avis
FROM f_avis f JOIN d_client c ON f.client_key = c.client_key JOIN d_produit p ON f.produit_key = p.produit_key GROUP BY 1, 2
UNION ALL
SELECT c.customer_state, NULL, FALSE, TRUE, CASE WHEN count(review_score) > 0 THEN sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) / 100 END AS note_moyenne, count(DISTINCT review_id) AS nombre_avis FROM f_avis f JOIN d_client c ON f.client_key = c.client_key JOIN d_produit p ON f.produit_key = p.produit_key GROUP BY 1
UNION ALL
SELECT NULL, p.product_category_name_english, TRUE, FALSE, CASE WHEN count(review_score) > 0 THEN sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) / 100 END AS note_moyenne, count(DISTINCT review_id) AS nombre_avis FROM f_avis f JOIN d_client c ON f.client_key = c.client_key JOIN d_produit p ON f.produit_key = p.produit_key GROUP BY 2
UNION ALL
SELECT NULL, NULL, TRUE, TRUE, CASE WHEN count(review_score) > 0 THEN sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) / 100 END AS note_moyenne, count(DISTINCT review_id) AS nombre_avis FROM f_avis f JOIN d_client c ON f.client_key = c.client_key JOIN d_produit p ON f.produit_key = p.produit_key
