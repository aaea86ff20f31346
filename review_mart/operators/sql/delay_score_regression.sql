-- What delay_score_regression returns, stated in DuckDB SQL over the staging tables.
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
            THEN covar_pop(x, y) * covar_pop(x, y) / (var_pop(x) * var_pop(y)) END AS r2
FROM (SELECT CAST(delivery_delay_days AS DOUBLE) AS x, CAST(review_score AS DOUBLE) AS y FROM f_avis
      WHERE review_score IS NOT NULL AND delivery_delay_days IS NOT NULL) d
