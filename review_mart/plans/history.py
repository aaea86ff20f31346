"""Customer-history jobs that write their results.

Each applied batch writes the whole new customer dimension as a new snapshot
folder, quarantines conflicting change rows next to it and records the batch
date in an append-only log.  Each step reads the previous written snapshot,
so lineage never grows from one batch to the next, and a restarted replay
resumes after the last batch the log records.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from review_mart.operators import scd2
from review_mart.schemas import D_CLIENT
from review_mart.session import read_if_written, release_scratch
from review_mart.sources import mart_store
from review_mart.sources.staging import conform


LOG = "batch_date date, path string, n_rows long, applied_at timestamp_ntz"


def _snapshot(root: str, batch: dt.date) -> str:
    """A new folder for every run: a batch applied again may read what its first run wrote."""
    return f"{root.rstrip('/')}/d_client/batch={batch.isoformat()}/run={uuid.uuid4().hex}"


def _log(root: str) -> str:
    return f"{root.rstrip('/')}/_applied_batches"


def _record(spark: SparkSession, root: str, batches: dict[dt.date, int | None], path: str) -> None:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(d, path, n, now) for d, n in batches.items()], LOG).coalesce(1).write.mode("append").parquet(_log(root))


def apply_batch(spark: SparkSession, root: str, dim: DataFrame, changes: DataFrame, as_of: dt.date) -> DataFrame:
    """Apply one cleaned change batch and write the new dimension snapshot.

    Fails (``scd2.HistoryError``) without writing anything when the batch
    would end a version before it starts.  Returns the written dimension.
    """
    scratch: list[str] = []
    new_dim, conflicts = scd2.scd2_apply(dim, changes, as_of, scratch)
    path = _snapshot(root, as_of)
    conform(new_dim, D_CLIENT, "d_client").write.mode("overwrite").parquet(path)
    quarantine = conflicts.withColumns({"batch_date": F.lit(as_of).cast("date"), "reason": F.lit("conflicting records")})
    if not conflicts.isEmpty():
        quarantine.write.mode("overwrite").parquet(f"{root.rstrip('/')}/quarantine/batch={as_of.isoformat()}")
    _record(spark, root, {as_of: None}, path)
    release_scratch(spark, scratch)
    return spark.read.schema(D_CLIENT).parquet(path)


def applied(spark: SparkSession, root: str) -> list[tuple[dt.date, str]]:
    """Batches applied under ``root`` and the dimension each run left, the latest run last."""
    return [(r["batch_date"], r["path"]) for r in _applied_rows(spark, root)]


def _applied_rows(spark: SparkSession, root: str) -> list[Row]:
    return read_if_written(spark, _log(root), LOG).orderBy("applied_at", "batch_date").collect()


def replay(spark: SparkSession, root: str, initial: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply every batch of the change feed in date order; resume after the last applied one.

    All pending batches are applied in one set-based pass (equal to applying
    them one by one), so catching up K batches rewrites the dimension once.
    The new snapshot is written first and the applied batch dates are logged
    after it; a run that stops in between is redone from the previous
    snapshot.  Only one row per batch reaches the driver.

    History can't be changed in the middle: a batch older than the last applied one,
    or more rows for an applied batch, raise ``scd2.HistoryError``.
    """
    sizes = {r["batch_date"]: r["count"] for r in updates.where("batch_date is not null").groupBy("batch_date").count().collect()}
    done = _applied_rows(spark, root)
    current = spark.read.schema(D_CLIENT).parquet(done[-1]["path"]) if done else initial
    seen = {r["batch_date"]: r["n_rows"] for r in done}
    pending = sorted(d for d in sizes if d not in seen)
    late = [d for d in pending if seen and d < max(seen)] + [d for d, n in seen.items() if n is not None and sizes.get(d, n) > n]
    if late:
        raise scd2.HistoryError(f"change rows came after later batches were applied: {sorted(map(str, late))}")
    if not pending:
        return conform(current, D_CLIENT, "d_client")
    scratch: list[str] = []
    new_dim, conflicts = scd2.scd2_apply_batches(current, updates, pending, scratch)
    path = _snapshot(root, pending[-1])
    conform(new_dim, D_CLIENT, "d_client").write.mode("overwrite").parquet(path)
    if not conflicts.isEmpty():
        conflicts.withColumn("reason", F.lit("conflicting records")).write.mode("overwrite").parquet(
            f"{root.rstrip('/')}/quarantine/through={pending[-1].isoformat()}"
        )
    _record(spark, root, {d: sizes[d] for d in pending}, path)
    release_scratch(spark, scratch)
    return conform(spark.read.schema(D_CLIENT).parquet(path), D_CLIENT, "d_client")


def demo_change(spark: SparkSession, root: str, dim: DataFrame, as_of: dt.date, city: str) -> DataFrame:
    """Move one current customer to ``city`` as a new version and list its versions.

    The picked customer is saved first, because closing its row changes which
    rows are current.
    """
    picked_path = f"{root.rstrip('/')}/picked"
    scd2.scd2_pick_current(dim, 1).select("customer_id").write.mode("overwrite").parquet(picked_path)
    picked = spark.read.parquet(picked_path)
    closed = scd2.scd2_close(dim, picked, "customer_id", as_of)
    moved = scd2.scd2_open_from_history(closed, picked.withColumn("customer_city", F.lit(city)), as_of)
    path = f"{root.rstrip('/')}/d_client"
    conform(moved, D_CLIENT, "d_client").write.mode("overwrite").parquet(path)
    return scd2.scd2_history(spark.read.schema(D_CLIENT).parquet(path), picked, "customer_id")


def write_changed_customers(spark: SparkSession, path: str, dim: DataFrame, changes: DataFrame, as_of: dt.date) -> str:
    """Write the customer dimension after a cleaned change batch into a new snapshot folder; gives the table's path.

    Conflicting change rows go to a quarantine folder beside it.
    """
    scratch: list[str] = []
    new_dim, conflicts = scd2.scd2_apply(dim, changes, as_of, scratch)
    mart_store.write_table(new_dim, path, "d_client")
    if not conflicts.isEmpty():
        quarantine = conflicts.withColumns({"batch_date": F.lit(as_of).cast("date"), "reason": F.lit("conflicting records")})
        quarantine.write.mode("overwrite").parquet(f"{path}/_quarantine")
    release_scratch(spark, scratch)
    return f"{path}/d_client"


def apply_batch_to_mart(spark: SparkSession, mart_root: str, changes: DataFrame, as_of: dt.date) -> DataFrame:
    """Apply one cleaned change batch to the published mart's customer dimension.

    The new d_client is written as its own folder and published as a new
    snapshot whose other five tables stay where they are, so the fact is not
    rewritten and existing fact rows keep their customer keys (closed
    versions keep theirs).  Returns the published dimension.
    """
    base = mart_store.current_snapshot(spark, mart_root)
    dim = mart_store.read_table(spark, mart_store.table_paths(spark, mart_root, base)["d_client"], "d_client")
    sid = mart_store.new_snapshot_id()
    target = write_changed_customers(spark, mart_store.snapshot_path(mart_root, sid), dim, changes, as_of)
    mart_store.publish(spark, mart_root, sid, {"d_client": target}, "customer_history", as_of, base)
    return mart_store.read_table(spark, target, "d_client")
