"""Reviews as a stream: fact rows appended per micro-batch, running figures.

The static part of the fact join -- orders with their current customer key
and purchase date key, items with product and seller keys, and the order
key -- is written once, at order x item grain, to the shared checkpoint
folder.  Each micro-batch of reviews then needs one stream-static join on
``order_id``.  Late and repeated reviews are ordinary rows: they yield their
fact rows like any other, and nothing is dropped for lateness.

Exactly-once output:

* fact rows are written per micro-batch into the partition
  ``stream_batch=<epoch>`` with dynamic partition overwrite, so a replayed
  epoch replaces its own rows; keys of an epoch start above the largest key of
  the earlier epochs, recorded in a small key log;
* running figures are Spark stateful aggregations checkpointed with the
  query; distinct review counts use streaming deduplication state, so they
  are exact across micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from review_mart.functions import rounded_ratio
from review_mart.operators.fact import FACT_COLUMNS, UNKEYED_COLUMNS, order_side, item_side, review_measures, KEY_COLUMNS
from review_mart.operators.keys import with_surrogate_key
from review_mart.schemas import STAGING_SCHEMAS
from review_mart.session import read_if_written, release_scratch, scratch_path
from review_mart.sources.mart_store import Mart
from review_mart.sources.staging import Staging

EPOCH_COLUMN = "stream_batch"
KEY_LOG = "epoch long, max_key long"
#: Times of an order from which the measures of its reviews are computed.
ORDER_TIMES = ("order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")


def review_stream(
    spark: SparkSession, path: str, base_path: str | None = None, files_per_trigger: int | None = None, table: str = "stg_reviews"
) -> DataFrame:
    """Staging reviews, or another staging table, read as a stream of Parquet files in file order."""
    reader = spark.readStream.schema(STAGING_SCHEMAS[table])
    if base_path:
        reader = reader.option("basePath", base_path)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def static_lookup(spark: SparkSession, st: Staging, mart: Mart, scratch: list[str] | None = None) -> DataFrame:
    """Order x item rows with all five keys, written once for the stream to join.

    Only what the fact needs is kept: the ids of products, sellers and customers have
    done their work once the keys are found, and would be most of what is sent and stored.
    The folder is appended to ``scratch``, so the caller can release it after the stream.
    """
    rows = (
        order_side(st, mart)
        .join(item_side(st, mart), "order_id")
        .join(mart.d_commande.select("order_id", "commande_key"), "order_id")
        .select("order_id", *ORDER_TIMES, *KEY_COLUMNS)
    )
    path = scratch_path(spark, "stream-lookup")
    rows.write.mode("overwrite").parquet(path)
    if scratch is not None:
        scratch.append(path)
    return spark.read.schema(rows.schema).parquet(path)


def stream_fact_rows(reviews: DataFrame, lookup: DataFrame) -> DataFrame:
    """Fact rows (without avis_key) for a stream or batch of review rows."""
    rows = reviews.select(
        "review_id", "order_id", "review_score", "review_comment_message", "review_creation_date"
    ).join(lookup, "order_id")
    return review_measures(rows).select(*UNKEYED_COLUMNS)


def _key_log(out: str) -> str:
    return f"{out.rstrip('/')}_keys"


def run_review_stream_fact(spark: SparkSession, reviews: DataFrame, lookup: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Append the fact rows of every micro-batch to ``out``; returns the fact table."""
    stored = StructType([StructField("avis_key", LongType()), *stream_fact_rows(reviews, lookup).schema.fields, StructField(EPOCH_COLUMN, LongType())])

    def write_batch(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        log = read_if_written(session, _key_log(out), KEY_LOG).where(F.col("epoch") < epoch)
        start = int(log.agg(F.max("max_key")).first()[0] or 0) + 1
        # Once written, the batch has a known size: Spark broadcasts a small one and scans the lookup once.
        scratch = [scratch_path(session, "stream-reviews")]
        batch.write.parquet(scratch[0])
        rows = stream_fact_rows(session.read.schema(batch.schema).parquet(scratch[0]), lookup)
        keyed = with_surrogate_key(rows, "avis_key", start=start, label="stream-fact", scratch=scratch)
        keyed.withColumn(EPOCH_COLUMN, F.lit(epoch)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(EPOCH_COLUMN).parquet(out)
        release_scratch(session, scratch)
        written = read_if_written(session, out, stored).where(F.col(EPOCH_COLUMN) == epoch)
        # Keys have no gaps within an epoch, and counting rows reads no column.
        session.createDataFrame([(epoch, start + written.count() - 1)], KEY_LOG).coalesce(1).write.mode(
            "append"
        ).parquet(_key_log(out))

    query = (
        reviews.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_if_written(spark, out, stored).select(*FACT_COLUMNS)


def _with_first_seen(fact_stream: DataFrame, group: tuple[str, ...]) -> DataFrame:
    """Fact rows plus one marker row per first sighting of (group, review_id)."""
    measures = fact_stream.select(
        *group,
        "review_id",
        "review_score",
        "is_positive_review",
        "is_negative_review",
        "delivery_delay_days",
        F.lit(1).alias("_row"),
        F.lit(0).alias("_first"),
    )
    firsts = (
        fact_stream.where(F.col("review_id").isNotNull())
        .dropDuplicates([*group, "review_id"])
        .select(
            *group,
            "review_id",
            F.lit(None).cast("int").alias("review_score"),
            F.lit(None).cast("int").alias("is_positive_review"),
            F.lit(None).cast("int").alias("is_negative_review"),
            F.lit(None).cast("int").alias("delivery_delay_days"),
            F.lit(0).alias("_row"),
            F.lit(1).alias("_first"),
        )
    )
    return measures.unionByName(firsts)


def running_global_kpis(fact_stream: DataFrame) -> DataFrame:
    """Streaming aggregate with the global_kpis columns."""
    rows = F.sum("_row")
    return _with_first_seen(fact_stream, ()).agg(
        F.coalesce(rows, F.lit(0)).alias("nb_lignes_faits"),
        F.coalesce(F.sum("_first"), F.lit(0)).alias("nb_avis_distincts"),
        rounded_ratio(F.sum("review_score"), F.count("review_score")).alias("note_moyenne"),
        rounded_ratio(F.sum("is_positive_review") * 100, rows).alias("taux_avis_positifs"),
        rounded_ratio(F.sum("is_negative_review") * 100, rows).alias("taux_avis_negatifs"),
        rounded_ratio(F.sum("delivery_delay_days"), F.count("delivery_delay_days")).alias("retard_moyen_livraison"),
    )


def running_monthly_satisfaction(fact_stream: DataFrame, dates: DataFrame) -> DataFrame:
    """Streaming aggregate per purchase (year, month); no watermark, so late rows still count."""
    with_month = fact_stream.join(F.broadcast(dates.select("time_key", "year", "month")), "time_key")
    return (
        _with_first_seen(with_month, ("year", "month"))
        .groupBy("year", "month")
        .agg(
            rounded_ratio(F.sum("review_score"), F.count("review_score")).alias("note_moyenne"),
            F.sum("_first").cast("long").alias("nombre_avis"),
        )
    )


def run_running_aggregate(spark: SparkSession, aggregate: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Keep ``out`` equal to the latest complete result of a streaming aggregate."""

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("_epoch", F.lit(epoch)).write.mode("overwrite").parquet(f"{out.rstrip('/')}/epoch={epoch}")
        batch.sparkSession.createDataFrame([(epoch,)], "epoch long").coalesce(1).write.mode("append").parquet(
            f"{out.rstrip('/')}_epochs"
        )

    query = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = read_if_written(spark, f"{out.rstrip('/')}_epochs", "epoch long").agg(F.max("epoch")).first()[0]
    if latest is None:
        return spark.createDataFrame([], aggregate.schema)
    return spark.read.parquet(f"{out.rstrip('/')}/epoch={latest}").drop("_epoch")
