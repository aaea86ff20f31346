-- What primary_key_check returns, stated in DuckDB SQL over the staging tables.
SELECT 'D_CLIENT' AS table_name,
       (SELECT count(*) FROM d_client WHERE client_key IS NULL) AS nb_cles_nulles,
       (SELECT count(*) FROM (SELECT client_key FROM d_client WHERE client_key IS NOT NULL GROUP BY client_key HAVING count(*) > 1) x) AS nb_cles_repetees
UNION ALL
SELECT 'D_PRODUIT' AS table_name,
       (SELECT count(*) FROM d_produit WHERE produit_key IS NULL) AS nb_cles_nulles,
       (SELECT count(*) FROM (SELECT produit_key FROM d_produit WHERE produit_key IS NOT NULL GROUP BY produit_key HAVING count(*) > 1) x) AS nb_cles_repetees
UNION ALL
SELECT 'D_VENDEUR' AS table_name,
       (SELECT count(*) FROM d_vendeur WHERE vendeur_key IS NULL) AS nb_cles_nulles,
       (SELECT count(*) FROM (SELECT vendeur_key FROM d_vendeur WHERE vendeur_key IS NOT NULL GROUP BY vendeur_key HAVING count(*) > 1) x) AS nb_cles_repetees
UNION ALL
SELECT 'D_COMMANDE' AS table_name,
       (SELECT count(*) FROM d_commande WHERE commande_key IS NULL) AS nb_cles_nulles,
       (SELECT count(*) FROM (SELECT commande_key FROM d_commande WHERE commande_key IS NOT NULL GROUP BY commande_key HAVING count(*) > 1) x) AS nb_cles_repetees
UNION ALL
SELECT 'D_TEMPS' AS table_name,
       (SELECT count(*) FROM d_temps WHERE time_key IS NULL) AS nb_cles_nulles,
       (SELECT count(*) FROM (SELECT time_key FROM d_temps WHERE time_key IS NOT NULL GROUP BY time_key HAVING count(*) > 1) x) AS nb_cles_repetees
UNION ALL
SELECT 'F_AVIS' AS table_name,
       (SELECT count(*) FROM f_avis WHERE avis_key IS NULL) AS nb_cles_nulles,
       (SELECT count(*) FROM (SELECT avis_key FROM f_avis WHERE avis_key IS NOT NULL GROUP BY avis_key HAVING count(*) > 1) x) AS nb_cles_repetees
