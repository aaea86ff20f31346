-- What score_distribution returns, stated in DuckDB SQL over the staging tables.
SELECT review_score, count(*) AS nb_lignes, count(DISTINCT review_id) AS nb_avis_distincts
FROM f_avis GROUP BY review_score ORDER BY review_score NULLS LAST
