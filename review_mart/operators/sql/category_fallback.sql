-- What category_fallback returns, stated in DuckDB SQL over the staging tables.
SELECT * FROM d_produit
