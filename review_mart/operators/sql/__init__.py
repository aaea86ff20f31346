"""Reference SQL (DuckDB dialect) stating what several jobs return.

``mart_tables.sql`` builds the dimensions from the staging tables as common
table expressions; each ``<job>.sql`` is the query over them.  Reports also read the
review fact, ``f_avis``, which has to be a table or view of the loaded mart.  Tests
compare the results with those of the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

# Jobs whose SQL reads only the staging tables, without the mart prefix.
STAGING_ONLY = frozenset(
    {"mart_conform", "fact_drop_audit", "staging_duplicate_report", "staging_null_profile", "staging_ingest"}
)
