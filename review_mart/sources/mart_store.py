"""Snapshot storage of the mart on Parquet.

Parquet files cannot be updated in place, so every load or history change
writes a complete new snapshot folder ``<root>/snapshots/<id>/<table>`` and
then appends one row to the manifest table ``<root>/_manifest``.  Readers take
the newest snapshot listed in the manifest, so they see either the previous
mart or the complete new one, never a mix.  A load that stops before its
manifest row is written leaves an unlisted folder that no reader ever opens;
a rerun writes a fresh snapshot.

The fact table is stored partitioned by ``load_batch`` so that an appended
batch is one partition that can be rewritten idempotently.  The manifest lists the
batches that readers see, so a batch appears together with the other tables published
with it, and one that was only partly written never does.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from review_mart.schemas import MART_SCHEMAS, REPORT_ORDER
from review_mart.session import PACKED
from review_mart.sources.staging import conform

BATCH_COLUMN = "load_batch"
FULL_LOAD_BATCH = "full"
MANIFEST = "snapshot_id string, table_name string, path string, kind string, as_of date, published_at timestamp_ntz, batches array<string>"


class StaleSnapshot(RuntimeError):
    """The mart has changed since the tables to publish were derived from it."""


@dataclass(frozen=True)
class Mart:
    """The five dimensions and the review fact of one snapshot."""

    d_temps: DataFrame
    d_client: DataFrame
    d_produit: DataFrame
    d_vendeur: DataFrame
    d_commande: DataFrame
    f_avis: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Mart":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(tables)
        return Mart(**values)


def new_snapshot_id() -> str:
    """Sortable, unique snapshot id: UTC time then a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def snapshot_path(root: str, snapshot_id: str) -> str:
    return f"{root.rstrip('/')}/snapshots/{snapshot_id}"


def clustered(fact: DataFrame) -> DataFrame:
    """Fact rows by purchase date within their load batch, so a filter on dates skips row groups."""
    return fact.repartitionByRange("time_key", "review_id").sortWithinPartitions(BATCH_COLUMN, "time_key", "review_id")


def write_table(df: DataFrame, path: str, name: str) -> None:
    """Write one mart table with its declared schema (the schema is enforced)."""
    if name == "f_avis":
        if BATCH_COLUMN not in df.columns:
            df = df.withColumn(BATCH_COLUMN, F.lit(FULL_LOAD_BATCH))
        typed = conform(df, stored_schema(name), name)
        clustered(typed).write.mode("overwrite").options(**PACKED).partitionBy(BATCH_COLUMN).parquet(f"{path}/{name}")
    else:
        conform(df, MART_SCHEMAS[name], name).write.mode("overwrite").options(**PACKED).parquet(f"{path}/{name}")


def write_snapshot(mart: Mart, root: str, snapshot_id: str, tables=REPORT_ORDER) -> dict[str, str]:
    """Write the given tables under a new snapshot folder; returns table -> path."""
    path = snapshot_path(root, snapshot_id)
    for name in tables:
        write_table(mart.table(name), path, name)
    return {name: f"{path}/{name}" for name in tables}


def _manifest(root: str) -> str:
    return f"{root.rstrip('/')}/_manifest"


def publish(
    spark: SparkSession,
    root: str,
    snapshot_id: str,
    tables: dict[str, str],
    kind: str,
    as_of: dt.date | None = None,
    base: str | None = None,
    batches: list[str] | None = None,
) -> None:
    """Make a fully written snapshot the one readers see.

    The manifest gets one row per mart table pointing at its folder; tables
    not in ``tables`` keep pointing where the previous snapshot pointed (a
    history change rewrites only d_client).  The rows are appended in one
    write, committed as a whole.  ``base`` names the snapshot that the new tables were
    derived from; if another one has been published since, nothing is published.
    ``batches`` are the load batches of the fact that readers see from now on: by default
    those they saw before, or the full load of a new fact.
    """
    if base and current_snapshot(spark, root) != base:
        raise StaleSnapshot(f"{base} is no longer the current mart; run the change again")
    paths = dict(tables)
    missing = [t for t in REPORT_ORDER if t not in paths]
    if missing:
        previous, seen = listed(spark, root, base)
        paths.update({t: previous[t] for t in missing})
        if "f_avis" in missing and batches is None:
            batches = seen
    elif batches is None:
        batches = [FULL_LOAD_BATCH]
    published = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(snapshot_id, t, paths[t], kind, as_of, published, batches if t == "f_avis" else None) for t in REPORT_ORDER]
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").parquet(_manifest(root))


def _newest() -> Column:
    """The snapshot published last, whenever its build began."""
    return F.max_by("snapshot_id", F.struct("published_at", "snapshot_id"))


def current_snapshot(spark: SparkSession, root: str) -> str:
    """Id of the newest published snapshot (a one-value aggregate)."""
    row = spark.read.parquet(_manifest(root)).agg(_newest()).first()
    if row is None or row[0] is None:
        raise FileNotFoundError(f"no published mart under {root}")
    return row[0]


def listed(spark: SparkSession, root: str, snapshot_id: str | None = None) -> tuple[dict[str, str], list[str] | None]:
    """table -> folder of a published snapshot (the newest by default), and the fact's load batches; one small job.

    Without a list of batches, all of them count.
    """
    manifest = spark.read.schema(MANIFEST).parquet(_manifest(root))
    sid = F.lit(snapshot_id) if snapshot_id else manifest.agg(_newest()).scalar()
    rows = manifest.where(F.col("snapshot_id") == sid).select("table_name", "path", "batches").collect()
    if not rows:
        raise FileNotFoundError(f"no published mart under {root}")
    return {r["table_name"]: r["path"] for r in rows}, next((r["batches"] for r in rows if r["table_name"] == "f_avis"), None)


def table_paths(spark: SparkSession, root: str, snapshot_id: str | None = None) -> dict[str, str]:
    """table -> folder of a published snapshot (the newest by default)."""
    return listed(spark, root, snapshot_id)[0]


def stored_schema(name: str) -> StructType:
    """Schema of a stored table (the fact also carries its load batch)."""
    schema = MART_SCHEMAS[name]
    if name == "f_avis":
        return StructType(schema.fields + [StructField(BATCH_COLUMN, StringType(), True)])
    return schema


def read_table(spark: SparkSession, path: str, name: str, keep_batch: bool = False) -> DataFrame:
    """One stored table read with its declared schema (no inference; empty tables read fine)."""
    df = spark.read.schema(stored_schema(name)).parquet(path)
    return df if keep_batch else df.select(*[f.name for f in MART_SCHEMAS[name].fields])


def read_tables(spark: SparkSession, paths: dict[str, str], keep_batch: bool = False) -> Mart:
    return Mart(**{name: read_table(spark, paths[name], name, keep_batch) for name in REPORT_ORDER if name in paths})


def read_mart(spark: SparkSession, root: str, keep_batch: bool = False, snapshot_id: str | None = None) -> Mart:
    """The newest published mart under ``root``, or the given snapshot of it."""
    paths, batches = listed(spark, root, snapshot_id)
    mart = read_tables(spark, paths, keep_batch=True)
    fact = mart.f_avis if batches is None else mart.f_avis.where(F.col(BATCH_COLUMN).isin(batches))
    return mart.replace(f_avis=fact if keep_batch else fact.drop(BATCH_COLUMN))
