-- What satisfaction_by_month returns, stated in DuckDB SQL over the staging tables.
SELECT t.year, t.month, CASE WHEN count(review_score) > 0 THEN sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) / 100 END AS note_moyenne, count(DISTINCT review_id) AS nombre_avis
FROM f_avis f JOIN d_temps t ON f.time_key = t.time_key
GROUP BY t.year, t.month ORDER BY t.year, t.month
