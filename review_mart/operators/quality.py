"""Load checks of the mart and profiles of the staging extracts.

Each check is one aggregate per table, unioned, so a whole check runs as a
single Spark job.  Checks that compare keys first reduce the fact to one row
per key value (map-side combined) before any join, so the cost of a join
grows with the number of distinct keys, not with the fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from review_mart.functions import is_blank, rounded_mean, text_length
from review_mart.schemas import FOREIGN_KEYS, PRIMARY_KEYS, REPORT_ORDER, TEXT_LIMITS
from review_mart.sources.mart_store import Mart
from review_mart.sources.staging import Staging


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def mart_row_counts(mart: Mart) -> DataFrame:
    """table_name (upper case), nb_lignes for the six mart tables."""
    return _union(
        [
            mart.table(name).agg(F.count(F.lit(1)).alias("nb_lignes")).select(
                F.lit(name.upper()).alias("table_name"), "nb_lignes"
            )
            for name in REPORT_ORDER
        ]
    )


def fact_summary(fact: DataFrame) -> DataFrame:
    """nb_lignes_faits, nb_avis_distincts, note_moyenne of the fact."""
    return fact.agg(
        F.count(F.lit(1)).alias("nb_lignes_faits"),
        F.count_distinct("review_id").alias("nb_avis_distincts"),
        rounded_mean("review_score").alias("note_moyenne"),
    )


def score_histogram(fact: DataFrame) -> DataFrame:
    """Fact rows per review score (NULL is a group), sorted by score."""
    return (
        fact.groupBy("review_score")
        .agg(F.count(F.lit(1)).alias("nombre"))
        .orderBy(F.col("review_score").asc_nulls_last())
    )


def _names(column: str, names) -> F.Column:
    """Map a small integer code back to its name."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.col(column) + 1).alias(column.lstrip("_"))


def _tagged_keys(mart: Mart) -> DataFrame:
    """(table code, key) for every row of the six tables: one union, no shuffle yet."""
    return _union(
        [
            mart.table(name).select(F.lit(i).alias("_table"), F.col(PRIMARY_KEYS[name]).cast("long").alias("key"))
            for i, name in enumerate(REPORT_ORDER)
        ]
    )


def key_profile(mart: Mart) -> DataFrame:
    """Per table: rows, NULL keys and repeated key values, in one aggregation.

    The keys of all six tables are tagged with a small code and grouped
    together, so the whole check is two shuffles however many tables there
    are; a repeated key collapses map-side before it moves.
    """
    per_key = _tagged_keys(mart).groupBy("_table", "key").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_key.groupBy("_table")
        .agg(
            F.sum("_n").cast("long").alias("nb_lignes"),
            F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("nb_cles_nulles"),
            F.count_if(F.col("key").isNotNull() & (F.col("_n") > 1)).alias("nb_cles_repetees"),
        )
        .select(_names("_table", [n.upper() for n in REPORT_ORDER]).alias("table_name"), "nb_lignes", "nb_cles_nulles", "nb_cles_repetees")
    )


def primary_key_check(mart: Mart) -> DataFrame:
    """NULL keys and repeated key values in each table."""
    profile = key_profile(mart)
    order = F.array_position(F.array(*[F.lit(n.upper()) for n in REPORT_ORDER]), F.col("table_name"))
    names = [n.upper() for n in REPORT_ORDER]
    # Tables with no rows still get their line.
    every = mart.f_avis.sparkSession.createDataFrame([(n,) for n in names], "table_name string")
    return (
        every.join(profile, "table_name", "left")
        .select(
            "table_name",
            F.coalesce("nb_cles_nulles", F.lit(0)).cast("long").alias("nb_cles_nulles"),
            F.coalesce("nb_cles_repetees", F.lit(0)).cast("long").alias("nb_cles_repetees"),
        )
        .orderBy(order)
    )


def foreign_key_check(mart: Mart) -> DataFrame:
    """Fact rows whose non-NULL key matches no dimension row, per foreign key.

    The fact is scanned once: each row yields its five (key code, value)
    pairs, which are counted per distinct value before the anti-join against
    the tagged dimension keys.
    """
    names = list(FOREIGN_KEYS)
    pairs = F.array(*[F.struct(F.lit(i).alias("_key"), F.col(k).alias("key")) for i, k in enumerate(names)])
    used = (
        mart.f_avis.select(F.inline(pairs))
        .where(F.col("key").isNotNull())
        .groupBy("_key", "key")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    known = _union(
        [mart.table(FOREIGN_KEYS[k]).select(F.lit(i).alias("_key"), F.col(k).alias("key")) for i, k in enumerate(names)]
    )
    orphans = (
        used.join(known, ["_key", "key"], "left_anti")
        .groupBy("_key")
        .agg(F.sum("_n").alias("_o"))
        .select(_names("_key", names).alias("key_name"), "_o")
    )
    every = mart.f_avis.sparkSession.createDataFrame([(k,) for k in names], "key_name string")
    order = F.array_position(F.array(*[F.lit(k) for k in names]), F.col("key_name"))
    return (
        every.join(orphans, "key_name", "left")
        .select("key_name", F.coalesce("_o", F.lit(0)).cast("long").alias("nb_orphelins"))
        .orderBy(order)
    )


def length_check(mart: Mart, limits=TEXT_LIMITS) -> DataFrame:
    """Values longer than their declared limit (trailing spaces not counted).

    One aggregate per table counts all its limited columns; the row is then
    expanded into one line per column.
    """
    by_table: dict[str, list[tuple[str, int]]] = {}
    for table, column, limit in limits:
        by_table.setdefault(table, []).append((column, limit))
    frames = []
    for table, cols in by_table.items():
        lines = F.array(
            *[
                F.struct(
                    F.lit(column).alias("column_name"),
                    F.lit(limit).cast("int").alias("max_length"),
                    F.count_if(text_length(column) > limit).cast("long").alias("nb_trop_longs"),
                )
                for column, limit in cols
            ]
        )
        frames.append(
            mart.table(table)
            .agg(lines.alias("_lines"))
            .select(F.lit(table.upper()).alias("table_name"), F.inline("_lines"))
        )
    return _union(frames)


def load_problems(pk: DataFrame, fk: DataFrame, lengths: DataFrame) -> DataFrame:
    """One row per failed check (empty when the mart may be published)."""
    return _union(
        [
            pk.where((F.col("nb_cles_nulles") > 0) | (F.col("nb_cles_repetees") > 0)).select(
                F.concat_ws(" ", F.lit("primary key"), "table_name").alias("problem"),
                (F.col("nb_cles_nulles") + F.col("nb_cles_repetees")).alias("nb"),
            ),
            fk.where(F.col("nb_orphelins") > 0).select(
                F.concat_ws(" ", F.lit("foreign key"), "key_name").alias("problem"), F.col("nb_orphelins").alias("nb")
            ),
            lengths.where(F.col("nb_trop_longs") > 0).select(
                F.concat_ws(" ", F.lit("too long"), "table_name", "column_name").alias("problem"),
                F.col("nb_trop_longs").alias("nb"),
            ),
        ]
    )


# ------------------------------------------------------------ staging profiles


def staging_duplicate_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows, distinct ids and conflicting ids of each staging table.

    Whole rows are grouped once (copies collapse map-side), then the distinct
    rows are grouped by their first column.
    """
    frames = []
    for name, df in tables.items():
        first = df.columns[0]
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_id = rows.groupBy(first).agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
        frames.append(
            per_id.agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("nb_lignes"),
                F.coalesce(F.sum("_versions"), F.lit(0)).cast("long").alias("nb_distinct"),
                F.count(first).alias("nb_ids"),
                F.count_if(F.col(first).isNotNull() & (F.col("_versions") > 1)).alias("nb_ids_conflicting"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return _union(frames)


def staging_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL and blank counts of every column of every staging table (one scan per table)."""
    frames = []
    for name, df in tables.items():
        rows = F.count(F.lit(1))
        lines = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    rows.alias("nb_lignes"),
                    F.count_if(F.col(f.name).isNull()).cast("long").alias("nb_null"),
                    (F.count_if(is_blank(f.name)) if isinstance(f.dataType, StringType) else F.lit(0)).cast("long").alias(
                        "nb_blank"
                    ),
                )
                for f in df.schema.fields
            ]
        )
        frames.append(df.agg(lines.alias("_lines")).select(F.lit(name).alias("table_name"), F.inline("_lines")))
    return _union(frames)


def fact_drop_audit(st: Staging) -> DataFrame:
    """Review rows that never reach the fact, by the first reason they are dropped.

    Everything is reduced to one row per ``order_id`` before it meets the
    reviews, so the audit costs a few aggregates plus one join.
    """
    known_customers = st.stg_customers.select("customer_id").distinct()
    orders = (
        st.stg_orders.join(known_customers.withColumn("_known", F.lit(True)), "customer_id", "left")
        .groupBy("order_id")
        .agg(
            F.max(F.col("order_purchase_timestamp").isNotNull()).alias("_has_time"),
            F.max(F.col("order_purchase_timestamp").isNotNull() & F.col("_known").isNotNull()).alias("_usable"),
        )
    )
    products = st.stg_products.select("product_id").distinct().withColumn("_p", F.lit(True))
    sellers = st.stg_sellers.select("seller_id").distinct().withColumn("_s", F.lit(True))
    items = (
        st.stg_order_items.select("order_id", "product_id", "seller_id")
        .join(products, "product_id", "left")
        .join(sellers, "seller_id", "left")
        .groupBy("order_id")
        .agg(F.max(F.col("_p").isNotNull() & F.col("_s").isNotNull()).alias("_item_ok"))
    )
    reason = (
        F.when(F.col("_has_time").isNull(), "no_order")
        .when(~F.col("_has_time"), "no_purchase_time")
        .when(~F.col("_usable"), "unknown_customer")
        .when(F.col("_item_ok").isNull(), "no_item")
        .when(~F.col("_item_ok"), "unknown_product_or_seller")
    )
    audited = (
        st.stg_reviews.select("review_id", "order_id")
        .join(orders, "order_id", "left")
        .join(items, "order_id", "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
    )
    return (
        audited.groupBy("reason")
        .agg(F.count(F.lit(1)).alias("nb_lignes"), F.count_distinct("review_id").alias("nb_avis"))
        .orderBy("reason")
    )
