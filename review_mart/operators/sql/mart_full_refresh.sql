-- What mart_full_refresh returns, stated in DuckDB SQL over the staging tables.
SELECT 'D_CLIENT' AS table_name, count(*) AS nb_lignes FROM d_client
UNION ALL SELECT 'D_PRODUIT', count(*) FROM d_produit
UNION ALL SELECT 'D_VENDEUR', count(*) FROM d_vendeur
UNION ALL SELECT 'D_COMMANDE', count(*) FROM d_commande
UNION ALL SELECT 'D_TEMPS', count(*) FROM d_temps
UNION ALL SELECT 'F_AVIS', count(*) FROM f_avis
