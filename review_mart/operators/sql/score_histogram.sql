-- What score_histogram returns, stated in DuckDB SQL over the staging tables.
SELECT review_score, count(*) AS nombre FROM f_avis GROUP BY review_score ORDER BY review_score NULLS LAST
