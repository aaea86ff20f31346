"""Ready-to-run jobs: one function per report, build or check.

Every job takes a session and the folder holding the staging extracts
(``stg_*.parquet``) and returns a DataFrame.  Jobs that need the stored mart
build it once per session and folder -- a full refresh published under the
session's checkpoint folder -- and reuse that snapshot afterwards, so a run of
many reports reads one mart.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from review_mart.operators import dimensions as dims
from review_mart.operators import fact as fact_ops
from review_mart.operators import baskets, cause_reports, delivery_times, nearby_sellers, quality, reports, scd2
from review_mart.plans import history, monthly, order_corrections, period_summaries, refresh, report_pack
from review_mart.session import checkpoint_root, release_scratch, scratch_path
from review_mart.sources.mart_store import Mart, read_mart
from review_mart.sources.staging import read_customer_updates, read_staging, read_table

LOAD_DATE = dt.date(2018, 10, 20)
FIRST_BATCH = dt.date(2018, 11, 1)
# Files a stream takes at once, so that a backlog is worked off in steps.
FILES_PER_BATCH = 200

_lock = threading.RLock()
_marts: dict[tuple[str, str], str] = {}


def mart_root(spark: SparkSession, folder: str) -> str:
    """The published mart of ``folder`` for this session, built on first use."""
    app = spark.sparkContext.applicationId
    key = (app, folder)
    with _lock:
        if key not in _marts:
            digest = hashlib.sha1(f"{app}:{folder}".encode()).hexdigest()[:16]
            root = f"{checkpoint_root(spark)}/review_mart/marts/{digest}"
            refresh.mart_full_refresh(spark, staging(spark, folder), root, LOAD_DATE)
            _marts[key] = root
        return _marts[key]


_stored: dict[tuple[str, str], Mart] = {}
_staged: dict[tuple[str, str], object] = {}


def staging(spark: SparkSession, folder: str):
    """Typed staging tables of ``folder`` (lazy DataFrames; schemas read once per session).

    Extracts are treated as immutable for the life of a session.
    """
    key = (spark.sparkContext.applicationId, folder)
    with _lock:
        if key not in _staged:
            _staged[key] = read_staging(spark, folder)
        return _staged[key]


def stored_mart(spark: SparkSession, folder: str) -> Mart:
    """The published mart of ``folder`` (lazy DataFrames; resolved once per session)."""
    key = (spark.sparkContext.applicationId, folder)
    root = mart_root(spark, folder)
    with _lock:
        if key not in _stored:
            _stored[key] = read_mart(spark, root)
        return _stored[key]


# ------------------------------------------------------------------ loads


def staging_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the eight staging extracts with their declared types; quarantine rows with a NULL id or an unreadable value; count per table."""
    from review_mart.sources.ingest import ingest_folder

    return ingest_folder(spark, folder, scratch_path(spark, "staging"), fmt="parquet")


def mart_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Product staging rows shaped to the d_produit schema: names, order and types, absent columns NULL."""
    return dims.mart_conform(staging(spark, folder).stg_products)


def mart_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild, check and publish all six mart tables as one snapshot; row count per table."""
    root = scratch_path(spark, "mart")
    return refresh.mart_full_refresh(spark, staging(spark, folder), root, LOAD_DATE)


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order records numbered densely from 1 by order id, then the other columns."""
    return dims.surrogate_keys(staging(spark, folder).stg_orders, start=1)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension: cleaned cities, whole-record deduplication, one open version each."""
    return dims.dim_customer(staging(spark, folder).stg_customers, LOAD_DATE)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension before translation: missing categories become 'Unknown', records deduplicated."""
    return dims.dim_product(staging(spark, folder).stg_products)


def category_translate(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension with the English category from an exact name match (one per name)."""
    st = staging(spark, folder)
    return dims.category_translate(dims.dim_product(st.stg_products), st.stg_category_translation)


def category_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Final product dimension: English name, else original name, else 'Unknown'."""
    st = staging(spark, folder)
    return dims.dim_product_final(st.stg_products, st.stg_category_translation)


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Seller dimension: cleaned cities, whole-record deduplication."""
    return dims.dim_seller(staging(spark, folder).stg_sellers)


def dim_order(spark: SparkSession, folder: str) -> DataFrame:
    """Order dimension: id, status and three timestamps, every status kept."""
    return dims.dim_order(staging(spark, folder).stg_orders)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension: one row per purchase date with year, quarter, month, day and weekday."""
    return dims.dim_date(staging(spark, folder).stg_orders)


def review_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each review joined to its order, the order's items and their product, seller and customer."""
    return fact_ops.review_items(staging(spark, folder))


def fact_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Joined review rows with the five dimension keys (current customer version, purchase date)."""
    return fact_ops.fact_key_lookup(staging(spark, folder), stored_mart(spark, folder))


def review_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The eight review measures of every joined review row."""
    return fact_ops.review_measure_rows(staging(spark, folder))


def fact_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The stored review fact of the session's mart."""
    return stored_mart(spark, folder).f_avis


def review_fact_append(spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2018, 7, 1)) -> DataFrame:
    """Load reviews before 2018-07-01, then append the later ones to the stored fact; the whole fact."""
    st = staging(spark, folder)
    # A zone-free literal: the comparison must not depend on the session time zone.
    limit = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    before = st.stg_reviews.where(F.col("review_creation_date") < limit)
    after = st.stg_reviews.where(F.col("review_creation_date") >= limit)
    root = scratch_path(spark, "mart-append")
    refresh.mart_full_refresh(spark, st.with_reviews(before), root, LOAD_DATE)
    return refresh.review_fact_append(spark, st, root, after, f"reviews-from-{cutoff:%Y%m%d%H%M%S}")


def monthly_mart_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load customer changes and reviews month by month; each fact row with the customer as of its load."""
    return monthly.monthly_mart_load(spark, staging(spark, folder), read_customer_updates(spark, folder), scratch_path(spark, "monthly-mart"), LOAD_DATE)


def fact_drop_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows that never reach the fact, by the first reason they drop out."""
    return quality.fact_drop_audit(staging(spark, folder))


# ------------------------------------------------------------------ checks


def mart_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each mart table."""
    return quality.mart_row_counts(stored_mart(spark, folder))


def fact_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows, distinct reviews and mean score."""
    return quality.fact_summary(stored_mart(spark, folder).f_avis)


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per review score."""
    return quality.score_histogram(stored_mart(spark, folder).f_avis)


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and repeated primary keys per mart table."""
    return quality.primary_key_check(stored_mart(spark, folder))


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose key has no dimension row, per foreign key."""
    return quality.foreign_key_check(stored_mart(spark, folder))


def length_check(spark: SparkSession, folder: str) -> DataFrame:
    """Values over their declared length in the thirteen limited columns."""
    return quality.length_check(stored_mart(spark, folder))


def _all_staging(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    st = staging(spark, folder)
    tables = {name: st.table(name) for name in st.__dataclass_fields__}
    tables["stg_customer_updates"] = read_customer_updates(spark, folder)
    return tables


def staging_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows, ids and conflicting ids per staging table."""
    return quality.staging_duplicate_report(_all_staging(spark, folder))


def staging_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and blank values per column of every staging table."""
    return quality.staging_null_profile(_all_staging(spark, folder))


# ------------------------------------------------------------------ reports


def global_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Overall figures: rows, reviews, mean score, positive and negative rates, mean delay."""
    return reports.global_kpis(stored_mart(spark, folder).f_avis)


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows and distinct reviews per score."""
    return reports.score_distribution(stored_mart(spark, folder).f_avis)


def satisfaction_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score and reviews per purchase year and month."""
    return reports.satisfaction_by_month(stored_mart(spark, folder))


def time_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score and reviews per purchase year, quarter and month."""
    return reports.time_drilldown(stored_mart(spark, folder))


def satisfaction_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score per English category with at least 20 reviews, lowest first."""
    return reports.satisfaction_by_category(stored_mart(spark, folder))


def category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score per English category plus a TOTAL_GENERAL row."""
    return reports.category_rollup(stored_mart(spark, folder))


def satisfaction_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score and reviews per customer state, lowest first."""
    return reports.satisfaction_by_region(stored_mart(spark, folder))


def satisfaction_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score and reviews for late, on-time, early and unknown deliveries."""
    return reports.satisfaction_by_delivery(stored_mart(spark, folder))


def dice(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score by year, state and category for 2018 in SP, RJ and MG (20+ reviews)."""
    return reports.dice(stored_mart(spark, folder))


def lowest_rated_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten lowest-rated sellers among those with at least 10 reviews."""
    return reports.lowest_rated_sellers(stored_mart(spark, folder))


def satisfaction_by_comment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score, reviews and comment length with and without a comment."""
    return reports.satisfaction_by_comment(stored_mart(spark, folder))


def multi_version_customer(spark: SparkSession, folder: str) -> DataFrame:
    """All dimension rows of one customer id that has several."""
    return reports.multi_version_customer(stored_mart(spark, folder).d_client)


def delivery_status_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score and reviews per English category and delivery status."""
    return reports.delivery_status_by_category(stored_mart(spark, folder))


def monthly_satisfaction_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score and reviews per purchase month and customer state."""
    return reports.monthly_satisfaction_by_region(stored_mart(spark, folder))


def time_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score by month with quarter, year and grand-total rows."""
    return reports.time_rollup(stored_mart(spark, folder))


def region_category_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score for every state and category combination with all subtotals."""
    return reports.region_category_cube(stored_mart(spark, folder))


def lowest_rated_sellers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """The three lowest-rated sellers of each seller state (10+ reviews)."""
    return reports.lowest_rated_sellers_by_state(stored_mart(spark, folder))


def category_rank_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Categories ranked by mean score within each purchase year (20+ reviews)."""
    return reports.category_rank_by_year(stored_mart(spark, folder))


def late_delivery_rate_by_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: share of late deliveries, mean delay and mean score (10+ reviews)."""
    return reports.late_delivery_rate_by_seller(stored_mart(spark, folder))


def days_to_review_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows, mean score and reviews per days from purchase to review."""
    return reports.days_to_review_histogram(stored_mart(spark, folder).f_avis)


def score_by_delay_days(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows, mean score and reviews per delivery delay in days."""
    return reports.score_by_delay_days(stored_mart(spark, folder).f_avis)


def satisfaction_report_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Write every report and load check of one mart snapshot; rows per report."""
    root = mart_root(spark, folder)
    return report_pack.run_report_pack(spark, root, f"{root}/reports")


# ------------------------------------------------------------------ history


def _history_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    st = staging(spark, folder)
    dim = dims.dim_customer(st.stg_customers, LOAD_DATE)
    batch = scd2.change_batch(read_customer_updates(spark, folder), FIRST_BATCH)
    return st.stg_customers, dim, batch


def scd2_pick_current(spark: SparkSession, folder: str) -> DataFrame:
    """One current customer version to change."""
    _, dim, _ = _history_inputs(spark, folder)
    return scd2.scd2_pick_current(dim, 1)


def scd2_close(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension with every current version of the first batch's persons closed."""
    _, dim, batch = _history_inputs(spark, folder)
    return scd2.scd2_close(dim, batch, "customer_unique_id", FIRST_BATCH)


def scd2_open_from_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Closed persons of the first batch reopened from a staging record with the new city."""
    stg, dim, batch = _history_inputs(spark, folder)
    closed = scd2.scd2_close(dim, batch, "customer_unique_id", FIRST_BATCH)
    return scd2.scd2_open_from_staging(closed, stg, batch, FIRST_BATCH)


def scd2_open_from_history(spark: SparkSession, folder: str) -> DataFrame:
    """Closed customers of the first batch reopened from their newest version with the new city."""
    _, dim, batch = _history_inputs(spark, folder)
    closed = scd2.scd2_close(dim, batch, "customer_id", FIRST_BATCH)
    return scd2.scd2_open_from_history(closed, batch, FIRST_BATCH)


def scd2_apply(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension after applying the first change batch (written as a snapshot)."""
    _, dim, batch = _history_inputs(spark, folder)
    root = scratch_path(spark, "customer-history")
    return history.apply_batch(spark, root, dim, batch, FIRST_BATCH)


def scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """All versions of the customers in the first change batch after it is applied."""
    _, dim, batch = _history_inputs(spark, folder)
    new_dim, _ = scd2.scd2_apply(dim, batch, FIRST_BATCH)
    return scd2.scd2_history(new_dim, batch, "customer_id")


def scd2_change_classify(spark: SparkSession, folder: str) -> DataFrame:
    """new, changed, unchanged or conflict for each customer id of the first batch."""
    _, dim, batch = _history_inputs(spark, folder)
    return scd2.scd2_change_classify(dim, batch)


def scd2_demo_change(spark: SparkSession, folder: str) -> DataFrame:
    """Move one customer to 'rio de janeiro' as a new version; its versions."""
    _, dim, _ = _history_inputs(spark, folder)
    root = scratch_path(spark, "customer-demo")
    return history.demo_change(spark, root, dim, FIRST_BATCH, "rio de janeiro")


def _replayed(spark: SparkSession, folder: str) -> DataFrame:
    """The replayed history of ``folder``; later calls in the session resume from its log."""
    st = staging(spark, folder)
    dim = dims.dim_customer(st.stg_customers, LOAD_DATE)
    digest = hashlib.sha1(f"{spark.sparkContext.applicationId}:{folder}".encode()).hexdigest()[:16]
    root = f"{checkpoint_root(spark)}/review_mart/history/{digest}"
    return history.replay(spark, root, dim, read_customer_updates(spark, folder))


def scd2_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension after every change batch in date order."""
    return _replayed(spark, folder)


def scd2_as_of(spark: SparkSession, folder: str, at: dt.date = dt.date(2019, 1, 15)) -> DataFrame:
    """Customer versions valid on 2019-01-15 after the replay."""
    return scd2.scd2_as_of(_replayed(spark, folder), at)


def scd2_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Several or no current versions, flag mismatches, reversed or overlapping validity."""
    return scd2.scd2_integrity_check(_replayed(spark, folder))


# ------------------------------------------------------------------ streams


def _stream_inputs(spark: SparkSession, folder: str):
    from review_mart.streaming import reviews as streams

    st = staging(spark, folder)
    mart = stored_mart(spark, folder)
    source = streams.review_stream(spark, f"{folder.rstrip('/')}/{{stg_reviews.parquet}}", base_path=folder, files_per_trigger=FILES_PER_BATCH)
    return streams, st, mart, source


def review_stream_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews read as a stream and appended to a fact table per micro-batch."""
    streams, st, mart, source = _stream_inputs(spark, folder)
    scratch: list[str] = []
    lookup = streams.static_lookup(spark, st, mart, scratch)
    out = scratch_path(spark, "stream-fact")
    fact = streams.run_review_stream_fact(spark, source, lookup, out, f"{out}_checkpoint")
    release_scratch(spark, scratch)
    return fact


def streaming_global_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The overall figures kept up to date while reviews stream in."""
    streams, st, mart, source = _stream_inputs(spark, folder)
    scratch: list[str] = []
    lookup = streams.static_lookup(spark, st, mart, scratch)
    out = scratch_path(spark, "stream-kpis")
    agg = streams.running_global_kpis(streams.stream_fact_rows(source, lookup))
    result = streams.run_running_aggregate(spark, agg, out, f"{out}_checkpoint")
    release_scratch(spark, scratch)
    return result


def streaming_monthly_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score and reviews per purchase month kept up to date while reviews stream in."""
    streams, st, mart, source = _stream_inputs(spark, folder)
    scratch: list[str] = []
    lookup = streams.static_lookup(spark, st, mart, scratch)
    out = scratch_path(spark, "stream-monthly")
    agg = streams.running_monthly_satisfaction(streams.stream_fact_rows(source, lookup), mart.d_temps)
    result = streams.run_running_aggregate(spark, agg, out, f"{out}_checkpoint")
    release_scratch(spark, scratch)
    return result.select("year", "month", "note_moyenne", "nombre_avis").orderBy("year", "month")


# ------------------------------------------------------------------ analytics


def approx_satisfaction_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score per English category with a sketch-based review count."""
    from review_mart.operators import analytics

    return analytics.approx_satisfaction_by_category(stored_mart(spark, folder))


def approx_global_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Overall figures with a sketch-based distinct review count."""
    from review_mart.operators import analytics

    return analytics.approx_global_kpis(stored_mart(spark, folder).f_avis)


def delay_score_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of score on delivery delay."""
    from review_mart.operators import analytics

    return analytics.delay_score_regression(stored_mart(spark, folder).f_avis)


def negative_review_model(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic model of negative reviews; held-out quality."""
    from review_mart.operators import model

    return model.negative_review_model(stored_mart(spark, folder))


# ------------------------------------------------------------------ further reports


def seller_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score per seller and month with the change from the previous month."""
    return reports.seller_monthly_trend(stored_mart(spark, folder))


def repeat_customer_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score of one-order against several-order customers."""
    return reports.repeat_customer_satisfaction(stored_mart(spark, folder))


def category_delay_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: mean score of late and of early deliveries and the gap."""
    return reports.category_delay_gap(stored_mart(spark, folder))


def review_answer_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: mean hours until the seller answers a review, and the share left unanswered."""
    return cause_reports.review_answer_delay(stored_mart(spark, folder), staging(spark, folder).stg_reviews)


def satisfaction_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score and reviews per way of paying, with the mean amount and instalments."""
    return cause_reports.satisfaction_by_payment_type(stored_mart(spark, folder), read_table(spark, folder, "stg_order_payments"))


def satisfaction_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score, reviews and delay per 100 km between seller and customer."""
    places = read_table(spark, folder, "stg_geolocation")
    return cause_reports.satisfaction_by_distance(staging(spark, folder), stored_mart(spark, folder), places)


def late_delivery_cause_by_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Late deliveries per seller: handed over too late, or delayed in transport."""
    return cause_reports.late_delivery_cause_by_seller(staging(spark, folder), stored_mart(spark, folder))


def complaint_words_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Words of negative comments per category, with their frequency in negative and positive reviews."""
    return cause_reports.complaint_words_by_category(stored_mart(spark, folder), staging(spark, folder).stg_reviews)


def customer_history_changes_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per change batch and state: customers who moved in, moved out or changed city."""
    return cause_reports.customer_history_changes_by_state(_replayed(spark, folder))


def delivery_time_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer state: the share of orders still undelivered after each number of days."""
    st = staging(spark, folder)
    return delivery_times.delivery_time_curve(st.stg_orders, st.stg_customers)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that several orders hold together, how far beyond chance, and their scores."""
    return baskets.products_bought_together(stored_mart(spark, folder))


def seller_score_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of steady review scores per seller (10+ reviews), cut where the scores shifted."""
    from review_mart.operators import score_shifts

    return score_shifts.seller_score_shifts(stored_mart(spark, folder))


def satisfaction_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score of every seller, category, region and delivery status, freed of the other three."""
    from review_mart.operators import score_factors

    return score_factors.satisfaction_factors(stored_mart(spark, folder))


def satisfaction_for_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, mean score and distinct reviews of every span of months, from stored monthly summaries."""
    return period_summaries.satisfaction_for_any_period(period_summaries.extend_summaries(spark, mart_root(spark, folder)))


def late_order_corrections(spark: SparkSession, folder: str, cutoff: str = "2018-07-01 00:00:00") -> DataFrame:
    """Correct a mart loaded with the orders known at 2018-07-01 once the full order extract arrives."""
    st, root = staging(spark, folder), scratch_path(spark, "mart-corrections")
    refresh.mart_full_refresh(spark, order_corrections.orders_known_at(st, cutoff), root, LOAD_DATE)
    fact = order_corrections.correct_orders(spark, root, st).select("review_id", "order_id", "review_score", "delivery_delay_days", "commande_key")
    orders = read_mart(spark, root).d_commande.select("commande_key", "order_status", "delivered_date")
    return fact.join(orders, "commande_key").drop("commande_key")


def nearest_better_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer area and category: the three nearest sellers rated better than what the area gets."""
    places = read_table(spark, folder, "stg_geolocation")
    return nearby_sellers.nearest_better_sellers(staging(spark, folder), stored_mart(spark, folder), places)


def overdue_review_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders without a review two weeks later, followed on the streams of orders and reviews."""
    from review_mart.streaming import overdue, reviews as streams

    orders, reviews = (
        streams.review_stream(spark, f"{folder.rstrip('/')}/{{{table}.parquet}}", folder, FILES_PER_BATCH, table) for table in ("stg_orders", "stg_reviews")
    )
    out = scratch_path(spark, "overdue-reviews")
    return overdue.follow_overdue_reviews(spark, orders, reviews, out, f"{out}_checkpoint")
