"""Type-2 history of the customer dimension.

A customer version is valid over the half-open interval
``[date_debut, date_fin)``; ``date_fin`` NULL means still open and
``is_current`` marks the open version.  Changes never rewrite a version's
attributes: they close the current version and append a new one whose key is
above every existing key, so "the newest version" is always the highest key.

All operators take and return whole DataFrames.  Matching a batch of changes
against the dimension is a join on the customer id; per-id decisions are
aggregates (map-side combined), so an id with many rows does not overload a
task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from review_mart.functions import clean_city
from review_mart.operators.keys import with_running_sum, with_surrogate_key
from review_mart.schemas import D_CLIENT, column_names
from review_mart.session import scratch_path, stored

CLIENT_COLUMNS = column_names(D_CLIENT)
RECORD_COLUMNS = ("customer_unique_id", "customer_id", "customer_city", "customer_state")

NEW, CHANGED, UNCHANGED, CONFLICT = "new", "changed", "unchanged", "conflict"


def clean_changes(changes: DataFrame) -> DataFrame:
    """Change rows cleaned like the dimension load; exact repeats merge."""
    return changes.select(
        "customer_unique_id",
        "customer_id",
        clean_city("customer_city").alias("customer_city"),
        "customer_state",
    ).distinct()


def change_batch(updates: DataFrame, batch_date: dt.date) -> DataFrame:
    """The cleaned rows of one batch of the customer change feed."""
    return clean_changes(updates.where(F.col("batch_date") == F.lit(batch_date).cast("date")))


def max_key(dim: DataFrame, key: str = "client_key") -> int:
    """The largest key in use (0 for an empty table): one value to the driver."""
    value = dim.agg(F.max(key)).first()[0]
    return int(value or 0)


def _open_versions(
    rows: DataFrame, as_of: dt.date, start: int, order: tuple[str, ...], scratch: list[str] | None = None
) -> DataFrame:
    opened = rows.select(*RECORD_COLUMNS).withColumns(
        {
            "date_debut": F.lit(as_of).cast("date"),
            "date_fin": F.lit(None).cast("date"),
            "is_current": F.lit(True),
        }
    )
    return with_surrogate_key(opened, "client_key", order, start, label="d_client_versions", scratch=scratch)


def scd2_pick_current(dim: DataFrame, n: int = 1) -> DataFrame:
    """``n`` current versions (the lowest keys), to be saved before changing rows."""
    return (
        dim.where(F.col("is_current") & F.col("date_fin").isNull())
        .orderBy("client_key")
        .limit(n)
        .select(*CLIENT_COLUMNS)
    )


def scd2_close(dim: DataFrame, keys: DataFrame, on: str, as_of: dt.date) -> DataFrame:
    """Close every current row whose ``on`` column is among ``keys``."""
    hits = keys.select(on).where(F.col(on).isNotNull()).distinct().withColumn("_hit", F.lit(True))
    closing = F.col("_hit").isNotNull() & F.col("is_current")
    return (
        dim.join(hits, on, "left")
        .withColumns(
            {
                "date_fin": F.when(closing, F.lit(as_of).cast("date")).otherwise(F.col("date_fin")),
                "is_current": F.when(closing, F.lit(False)).otherwise(F.col("is_current")),
            }
        )
        .select(*CLIENT_COLUMNS)
    )


def scd2_open_from_staging(dim: DataFrame, stg_customers: DataFrame, changes: DataFrame, as_of: dt.date) -> DataFrame:
    """Append one current version per changed person, copied from a staging row.

    The id and state come from the person's staging rows (the smallest
    customer_id, then the smallest state among its rows), the city from the
    change.  Nothing is closed.
    """
    cities = changes.groupBy("customer_unique_id").agg(F.min("customer_city").alias("customer_city"))
    first_ids = stg_customers.groupBy("customer_unique_id").agg(F.min("customer_id").alias("customer_id"))
    source = (
        stg_customers.join(first_ids, ["customer_unique_id", "customer_id"])
        .groupBy("customer_unique_id", "customer_id")
        .agg(F.min("customer_state").alias("customer_state"))
    )
    rows = cities.join(source, "customer_unique_id").select(*RECORD_COLUMNS)
    opened = _open_versions(rows, as_of, max_key(dim) + 1, ("customer_unique_id",))
    return dim.select(*CLIENT_COLUMNS).unionByName(opened)


def scd2_open_from_history(dim: DataFrame, changes: DataFrame, as_of: dt.date) -> DataFrame:
    """Append a current copy of each changed customer's newest closed version, with the new city."""
    latest = (
        dim.where(~F.col("is_current"))
        .groupBy("customer_id")
        .agg(F.max_by(F.struct(*RECORD_COLUMNS), F.col("client_key")).alias("_v"))
        .select("_v.*")
    )
    cities = changes.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("customer_city").alias("_city")
    )
    rows = latest.join(cities, "customer_id").withColumn("customer_city", F.col("_city"))
    opened = _open_versions(rows, as_of, max_key(dim) + 1, ("customer_id",))
    return dim.select(*CLIENT_COLUMNS).unionByName(opened)


def scd2_history(dim: DataFrame, keys: DataFrame, on: str = "customer_id") -> DataFrame:
    """All versions of the given customers, oldest key first."""
    wanted = keys.select(on).where(F.col(on).isNotNull()).distinct()
    return dim.join(wanted, on, "left_semi").select(*CLIENT_COLUMNS).orderBy("client_key")


def _classify_frame(dim: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per id: change_kind plus the (single) cleaned change record."""
    per_id = (
        changes.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_versions"), F.min(F.struct(*RECORD_COLUMNS)).alias("_change"))
    )
    # Customers that the batch doesn't name are dropped as the dimension is scanned.
    current = (
        dim.where(F.col("is_current"))
        .join(changes.select("customer_id"), "customer_id", "left_semi")
        .select("customer_id", "customer_city", "customer_state")
        .withColumn("_cur", F.lit(True))
    )
    joined = per_id.join(current, "customer_id", "left")
    same = F.col("customer_city").eqNullSafe(F.col("_change.customer_city")) & F.col("customer_state").eqNullSafe(
        F.col("_change.customer_state")
    )
    per_id_state = joined.groupBy("customer_id").agg(
        F.first("_versions").alias("_versions"),
        F.first("_change").alias("_change"),
        F.max(F.col("_cur").isNotNull()).alias("_has_current"),
        F.max(F.col("_cur").isNotNull() & same).alias("_same"),
    )
    kind = (
        F.when(F.col("_versions") > 1, CONFLICT)
        .when(~F.col("_has_current"), NEW)
        .when(F.col("_same"), UNCHANGED)
        .otherwise(CHANGED)
    )
    return per_id_state.withColumn("change_kind", kind)


def scd2_change_classify(dim: DataFrame, changes: DataFrame) -> DataFrame:
    """customer_id, change_kind for each id of a cleaned change batch."""
    return _classify_frame(dim, changes).select("customer_id", "change_kind").orderBy("customer_id")


class HistoryError(ValueError):
    """A change batch cannot be applied (it would end a version before it starts)."""


def scd2_apply(
    dim: DataFrame, changes: DataFrame, as_of: dt.date, scratch: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Apply one cleaned batch: close changed versions, open new ones, insert new ids.

    Returns ``(new_dimension, conflicts)``; conflicting ids (two different
    records in the batch) are not applied and come back as rows to quarantine.
    Raises ``HistoryError`` before anything is built when ``as_of`` precedes
    the start of a version it would close.

    The changes and their per-id classification are batch-sized; they are written
    once to the shared checkpoint folder and every later step reads them from there.
    Their folders (and the new keys' layout) are appended to ``scratch`` for the
    caller to release after writing the result.
    """
    scratch = [] if scratch is None else scratch
    changes = stored(changes, "changes", scratch)
    kinds = stored(_classify_frame(dim, changes), "change-kinds", scratch)

    to_close = kinds.where(F.col("change_kind") == CHANGED).select("customer_id")
    # One small job answers what the batch needs to know before it runs: the
    # largest key in use, whether it would end a version before it starts,
    # and whether anything conflicts.
    early = F.col("is_current") & (F.col("date_debut") > F.lit(as_of).cast("date"))
    facts = (
        dim.join(to_close.withColumn("_closing", F.lit(True)), "customer_id", "left")
        .agg(
            F.coalesce(F.max("client_key"), F.lit(0)).cast("long").alias("value"),
            F.count_if(early & F.col("_closing").isNotNull()).cast("long").alias("_early"),
        )
        .select(F.inline(F.array(F.struct(F.lit("max_key").alias("name"), F.col("value")), F.struct(F.lit("early").alias("name"), F.col("_early").alias("value")))))
        .unionByName(kinds.agg(F.count_if(F.col("change_kind") == CONFLICT).cast("long").alias("value")).select(F.lit("conflicts").alias("name"), "value"))
    )
    known = {r["name"]: r["value"] for r in facts.collect()}
    if known["early"]:
        raise HistoryError(f"batch dated {as_of} precedes the start of a version it would close")
    closed = scd2_close(dim, to_close, "customer_id", as_of)
    appended_rows = kinds.where(F.col("change_kind").isin(CHANGED, NEW)).select("_change.*")
    opened = _open_versions(appended_rows, as_of, int(known["max_key"]) + 1, ("customer_id",), scratch)
    if known["conflicts"]:
        conflicts = changes.join(kinds.where(F.col("change_kind") == CONFLICT).select("customer_id"), "customer_id", "left_semi")
    else:
        conflicts = changes.limit(0)
    return closed.unionByName(opened), conflicts


def scd2_apply_batches(
    dim: DataFrame, updates: DataFrame, batch_dates: list[dt.date], scratch: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Apply several change batches, in date order, in one set-based pass.

    Equal to applying them one after another with ``scd2_apply``, but the
    dimension is read and rewritten once instead of once per batch.  For each
    customer id only its own records matter: the first applied batch is the
    first non-conflicting record that matches none of the id's current
    versions, and after it a record applies exactly when it differs from the
    id's previous record.  The windows run over one id's batch records, a
    count bounded by the number of batches.  Returns ``(new_dimension,
    conflicts)``; raises ``HistoryError`` when a batch would end a version
    before it starts.
    """
    if not batch_dates:
        return dim.select(*CLIENT_COLUMNS), updates.limit(0)
    dates = sorted(batch_dates)
    spark = dim.sparkSession
    order = spark.createDataFrame([(d, i) for i, d in enumerate(dates)], "batch_date date, _k int")
    changes = (
        updates.join(F.broadcast(order), "batch_date")
        .select(
            "_k",
            "batch_date",
            "customer_unique_id",
            "customer_id",
            clean_city("customer_city").alias("customer_city"),
            "customer_state",
        )
        .where(F.col("customer_id").isNotNull())
        .distinct()
    )
    per_id = changes.groupBy("_k", "batch_date", "customer_id").agg(
        F.count(F.lit(1)).alias("_versions"), F.min(F.struct(*RECORD_COLUMNS)).alias("_change")
    )
    conflicts = changes.join(per_id.where(F.col("_versions") > 1).select("_k", "customer_id"), ["_k", "customer_id"], "left_semi")
    records = per_id.where(F.col("_versions") == 1).select("_k", "batch_date", "customer_id", "_change")

    current = dim.where(F.col("is_current")).select(
        "customer_id", F.col("customer_city").alias("_cur_city"), F.col("customer_state").alias("_cur_state"), F.lit(True).alias("_known")
    )
    same = F.col("_known") & F.col("_cur_city").eqNullSafe(F.col("_change.customer_city")) & F.col("_cur_state").eqNullSafe(
        F.col("_change.customer_state")
    )
    matched = (
        records.join(current, "customer_id", "left")
        .groupBy("_k", "batch_date", "customer_id")
        .agg(F.first("_change").alias("_change"), F.max(F.coalesce(same, F.lit(False))).alias("_matches_current"))
    )
    by_id = Window.partitionBy("customer_id").orderBy("_k")
    previous = F.lag("_change").over(by_id)
    flagged = matched.withColumn(
        "_differs_prev",
        ~(F.col("_change.customer_city").eqNullSafe(previous.customer_city) & F.col("_change.customer_state").eqNullSafe(previous.customer_state)),
    )
    first = flagged.where(~F.col("_matches_current")).groupBy("customer_id").agg(F.min("_k").alias("_k0"))
    applied = flagged.join(first, "customer_id").where(
        (F.col("_k") == F.col("_k0")) | ((F.col("_k") > F.col("_k0")) & F.col("_differs_prev"))
    )
    path = scratch_path(spark, "applied-changes")
    applied.write.mode("overwrite").parquet(path)
    if scratch is not None:
        scratch.append(path)
    applied = spark.read.schema(applied.schema).parquet(path)

    closing = applied.where(F.col("_k") == F.col("_k0")).select("customer_id", F.col("batch_date").alias("_closed_on"))
    known = (
        dim.join(closing, "customer_id", "left")
        .agg(
            F.coalesce(F.max("client_key"), F.lit(0)).cast("long").alias("_max"),
            F.count_if(F.col("is_current") & (F.col("date_debut") > F.col("_closed_on"))).alias("_early"),
        )
        .first()
    )
    if known["_early"]:
        raise HistoryError("a change batch precedes the start of a version it would close")
    closed = (
        dim.join(closing, "customer_id", "left")
        .withColumns(
            {
                "date_fin": F.when(F.col("is_current") & F.col("_closed_on").isNotNull(), F.col("_closed_on")).otherwise(
                    F.col("date_fin")
                ),
                "is_current": F.when(F.col("_closed_on").isNotNull(), F.lit(False)).otherwise(F.col("is_current")),
            }
        )
        .select(*CLIENT_COLUMNS)
    )
    next_start = F.lead("batch_date").over(Window.partitionBy("customer_id").orderBy("_k"))
    versions = applied.select(
        "_k",
        "_change.*",
        F.col("batch_date").alias("date_debut"),
        next_start.alias("date_fin"),
        next_start.isNull().alias("is_current"),
    )
    opened = with_surrogate_key(
        versions, "client_key", ("_k", "customer_id"), int(known["_max"]) + 1, label="d_client_versions", scratch=scratch
    ).select(*CLIENT_COLUMNS)
    return closed.unionByName(opened), conflicts.drop("_k")


def scd2_as_of(dim: DataFrame, at: dt.date) -> DataFrame:
    """The versions valid on ``at`` (half-open validity)."""
    at_col = F.lit(at).cast("date")
    return dim.where(
        (F.col("date_debut") <= at_col) & (F.col("date_fin").isNull() | (at_col < F.col("date_fin")))
    ).select(*CLIENT_COLUMNS)


def overlapping_customers(dim: DataFrame) -> DataFrame:
    """customer_ids with two versions whose half-open validity intervals overlap.

    Each non-empty version becomes two events, +1 at its start and -1 at its
    end (an open end never comes).  In (customer, date, ends-before-starts)
    order, a customer has overlapping versions exactly when its running count
    of open versions exceeds one.  The running count is a global prefix sum
    minus the prefix just before the customer's first event, so everything
    after the sort is a per-customer aggregate with map-side combine -- a
    customer with an enormous history never lands in a single task.
    """
    spans = dim.where(
        F.col("customer_id").isNotNull()
        & F.col("date_debut").isNotNull()
        & (F.col("date_fin").isNull() | (F.col("date_fin") > F.col("date_debut")))
    )
    events = spans.select("customer_id", F.col("date_debut").alias("_at"), F.lit(1).alias("_delta")).unionByName(
        spans.where(F.col("date_fin").isNotNull()).select(
            "customer_id", F.col("date_fin").alias("_at"), F.lit(-1).alias("_delta")
        )
    )
    swept = with_running_sum(events, "_delta", ["customer_id", "_at", "_delta"], "_open", label="history-sweep")
    per_customer = swept.groupBy("customer_id").agg(
        F.max("_open").alias("_peak"),
        F.min_by(F.col("_open") - F.col("_delta"), F.struct("_at", "_delta", "_position")).alias("_base"),
    )
    return per_customer.where(F.col("_peak") - F.col("_base") > 1).select("customer_id")


def scd2_integrity_check(dim: DataFrame) -> DataFrame:
    """Five always-present checks of a customer history.

    Overlap is found without comparing pairs of versions (see
    ``overlapping_customers``).  Zero-length versions are ignored.
    """
    per_id = dim.groupBy("customer_id").agg(
        F.count_if(F.col("is_current")).alias("_current"), F.count(F.lit(1)).alias("_rows")
    )
    ids = per_id.agg(
        F.count_if(F.col("_current") >= 2).alias("several_current"),
        F.count_if(F.col("_current") == 0).alias("no_current"),
    )
    rows = dim.agg(
        F.count_if(
            (F.col("is_current") & F.col("date_fin").isNotNull()) | (~F.col("is_current") & F.col("date_fin").isNull())
        ).alias("flag_mismatch"),
        F.count_if(F.col("date_fin") < F.col("date_debut")).alias("end_before_start"),
    )
    overlaps = overlapping_customers(dim).agg(F.count(F.lit(1)).alias("overlapping_versions"))
    checks = []
    for frame, names in ((ids, ("several_current", "no_current")), (rows, ("flag_mismatch", "end_before_start")), (overlaps, ("overlapping_versions",))):
        for name in names:
            checks.append(frame.select(F.lit(name).alias("check_name"), F.col(name).cast("long").alias("nb")))
    out = checks[0]
    for frame in checks[1:]:
        out = out.unionByName(frame)
    return out
