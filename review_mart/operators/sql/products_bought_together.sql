-- Pairs of products in at least two reviewed orders.
, held AS (
    SELECT DISTINCT order_id, product_id FROM f_avis JOIN d_produit USING (produit_key)
), reviews AS (
    SELECT DISTINCT order_id, review_id, review_score FROM f_avis
), pairs AS (
    SELECT a.product_id AS produit_1, b.product_id AS produit_2, count(*) AS nombre_commandes, list(a.order_id) AS orders
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT produit_1, produit_2, nombre_commandes,
       nombre_commandes * (SELECT count(DISTINCT order_id) FROM held)
           / ((SELECT count(*) FROM held WHERE product_id = produit_1) * (SELECT count(*) FROM held WHERE product_id = produit_2)) AS lift,
       (SELECT (200 * sum(review_score) + count(review_score)) // (2 * count(review_score)) / 100 FROM reviews WHERE order_id IN (SELECT unnest(orders))) AS note_moyenne
FROM pairs
