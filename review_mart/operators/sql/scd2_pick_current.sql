-- What scd2_pick_current returns, stated in DuckDB SQL over the staging tables.
SELECT * FROM d_client WHERE is_current AND date_fin IS NULL ORDER BY client_key LIMIT 1
