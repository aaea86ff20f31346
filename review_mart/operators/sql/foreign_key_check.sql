-- What foreign_key_check returns, stated in DuckDB SQL over the staging tables.
SELECT 'time_key' AS key_name, (SELECT count(*) FROM f_avis f WHERE f.time_key IS NOT NULL AND f.time_key NOT IN (SELECT time_key FROM d_temps WHERE time_key IS NOT NULL)) AS nb_orphelins
UNION ALL
SELECT 'client_key' AS key_name, (SELECT count(*) FROM f_avis f WHERE f.client_key IS NOT NULL AND f.client_key NOT IN (SELECT client_key FROM d_client WHERE client_key IS NOT NULL)) AS nb_orphelins
UNION ALL
SELECT 'produit_key' AS key_name, (SELECT count(*) FROM f_avis f WHERE f.produit_key IS NOT NULL AND f.produit_key NOT IN (SELECT produit_key FROM d_produit WHERE produit_key IS NOT NULL)) AS nb_orphelins
UNION ALL
SELECT 'vendeur_key' AS key_name, (SELECT count(*) FROM f_avis f WHERE f.vendeur_key IS NOT NULL AND f.vendeur_key NOT IN (SELECT vendeur_key FROM d_vendeur WHERE vendeur_key IS NOT NULL)) AS nb_orphelins
UNION ALL
SELECT 'commande_key' AS key_name, (SELECT count(*) FROM f_avis f WHERE f.commande_key IS NOT NULL AND f.commande_key NOT IN (SELECT commande_key FROM d_commande WHERE commande_key IS NOT NULL)) AS nb_orphelins
