-- What late_delivery_rate_by_seller returns, stated in DuckDB SQL over the staging tables.
SELECT v.seller_id, v.seller_city, v.seller_state,
       CASE WHEN count(delivery_delay_days) > 0 THEN sign(100 * count(*) FILTER (WHERE delivery_delay_days > 0)) * ((200 * abs(100 * count(*) FILTER (WHERE delivery_delay_days > 0)) + count(delivery_delay_days)) // (2 * count(delivery_delay_days))) / 100 END AS taux_retard,
       CASE WHEN count(delivery_delay_days) > 0 THEN sign(sum(delivery_delay_days)) * ((200 * abs(sum(delivery_delay_days)) + count(delivery_delay_days)) // (2 * count(delivery_delay_days))) / 100 END AS retard_moyen, CASE WHEN count(review_score) > 0 THEN sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) / 100 END AS note_moyenne, count(DISTINCT review_id) AS nombre_avis
FROM f_avis f JOIN d_vendeur v ON f.vendeur_key = v.vendeur_key
GROUP BY 1, 2, 3 HAVING count(DISTINCT review_id) >= 10
ORDER BY taux_retard DESC NULLS LAST, seller_id NULLS LAST, seller_city NULLS LAST, seller_state NULLS LAST
