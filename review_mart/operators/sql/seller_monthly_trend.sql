-- What seller_monthly_trend returns, stated in DuckDB SQL over the staging tables.
SELECT seller_id, seller_city, seller_state, year, month, note_moyenne, nombre_avis,
       round(note_moyenne - lag(note_moyenne) OVER (PARTITION BY seller_id, seller_city, seller_state ORDER BY year, month), 2)
           AS variation
FROM (
    SELECT v.seller_id, v.seller_city, v.seller_state, t.year, t.month, CASE WHEN count(review_score) > 0 THEN sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) / 100 END AS note_moyenne, count(DISTINCT review_id) AS nombre_avis
    FROM f_avis f JOIN d_vendeur v ON f.vendeur_key = v.vendeur_key JOIN d_temps t ON f.time_key = t.time_key
    GROUP BY 1, 2, 3, 4, 5
) m
ORDER BY seller_id NULLS LAST, seller_city NULLS LAST, seller_state NULLS LAST, year, month
