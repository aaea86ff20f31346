-- What multi_version_customer returns, stated in DuckDB SQL over the staging tables.
SELECT * FROM d_client
WHERE customer_id = (SELECT min(customer_id) FROM (SELECT customer_id FROM d_client WHERE customer_id IS NOT NULL
                                                    GROUP BY customer_id HAVING count(*) > 1) x)
ORDER BY client_key
