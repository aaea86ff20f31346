-- What time_rollup returns, stated in DuckDB SQL over the staging tables.
SELECT * FROM (
    SELECT 'month' AS niveau, t.year, t.quarter, t.month, CASE WHEN count(review_score) > 0 THEN sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) / 100 END AS note_moyenne, count(DISTINCT review_id) AS nombre_avis
    FROM f_avis f JOIN d_temps t ON f.time_key = t.time_key GROUP BY t.year, t.quarter, t.month
    UNION ALL
    SELECT 'quarter', t.year, t.quarter, CAST(NULL AS INT), CASE WHEN count(review_score) > 0 THEN sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) / 100 END AS note_moyenne, count(DISTINCT review_id) AS nombre_avis
    FROM f_avis f JOIN d_temps t ON f.time_key = t.time_key GROUP BY t.year, t.quarter
    UNION ALL
    SELECT 'year', t.year, CAST(NULL AS INT), CAST(NULL AS INT), CASE WHEN count(review_score) > 0 THEN sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) / 100 END AS note_moyenne, count(DISTINCT review_id) AS nombre_avis
    FROM f_avis f JOIN d_temps t ON f.time_key = t.time_key GROUP BY t.year
    UNION ALL
    SELECT 'total', CAST(NULL AS INT), CAST(NULL AS INT), CAST(NULL AS INT), CASE WHEN count(review_score) > 0 THEN sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) / 100 END AS note_moyenne, count(DISTINCT review_id) AS nombre_avis FROM f_avis
) x ORDER BY year NULLS LAST, quarter NULLS LAST, month NULLS LAST
