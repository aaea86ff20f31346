-- What category_rank_by_year returns, stated in DuckDB SQL over the staging tables.
SELECT year, categorie_produit,
       CAST(rank() OVER (PARTITION BY year ORDER BY note_moyenne NULLS LAST) AS INT) AS rang, note_moyenne, nombre_avis
FROM (
    SELECT t.year, p.product_category_name_english AS categorie_produit, CASE WHEN count(review_score) > 0 THEN sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) / 100 END AS note_moyenne, count(DISTINCT review_id) AS nombre_avis
    FROM f_avis f JOIN d_temps t ON f.time_key = t.time_key JOIN d_produit p ON f.produit_key = p.produit_key
    GROUP BY 1, 2 HAVING count(DISTINCT review_id) >= 20
) g ORDER BY year, rang, categorie_produit
