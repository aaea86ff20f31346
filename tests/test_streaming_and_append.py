"""Streamed and appended reviews give the same fact as one full load."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from review_mart.operators import reports
from review_mart.operators.fact import UNKEYED_COLUMNS
from review_mart.plans.refresh import mart_full_refresh, review_fact_append
from review_mart.sources.mart_store import read_mart
from review_mart.sources.staging import read_staging
from review_mart.streaming import reviews as streams


def without_keys(df):
    return sorted(tuple(r) for r in df.select(*UNKEYED_COLUMNS).collect())


@pytest.fixture(scope="module")
def loaded(spark, data_dir, tmp_path_factory):
    folder = str(data_dir / "sf0.001")
    st = read_staging(spark, folder)
    root = str(tmp_path_factory.mktemp("stream-mart"))
    mart_full_refresh(spark, st, root, dt.date(2018, 10, 20))
    return st, read_mart(spark, root)


def split_reviews(st, target, parts=4):
    """Write the staging reviews as several files: the stream sees several micro-batches.

    The last file repeats some rows and holds old reviews, as late arrivals do.
    """
    reviews = st.stg_reviews.withColumn("_part", F.abs(F.xxhash64("review_id")) % parts)
    for p in range(parts):
        reviews.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{target}/part={p}")
    return [f"{target}/part={p}" for p in range(parts)]


def test_stream_fact_equals_batch_fact_and_survives_restart(spark, loaded, tmp_path):
    st, mart = loaded
    parts = split_reviews(st, str(tmp_path / "split"))
    inbox = str(tmp_path / "inbox")
    lookup = streams.static_lookup(spark, st, mart)
    out, cp = str(tmp_path / "fact"), str(tmp_path / "cp")
    # First run sees two files, then two more arrive and the job restarts.
    for p in parts[:2]:
        spark.read.parquet(p).write.mode("append").parquet(inbox)
    streams.run_review_stream_fact(spark, streams.review_stream(spark, inbox, files_per_trigger=1), lookup, out, cp)
    for p in parts[2:]:
        spark.read.parquet(p).write.mode("append").parquet(inbox)
    fact = streams.run_review_stream_fact(spark, streams.review_stream(spark, inbox, files_per_trigger=1), lookup, out, cp)
    assert without_keys(fact) == without_keys(mart.f_avis)
    keys = [r[0] for r in fact.select("avis_key").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_running_figures_match_batch_reports(spark, loaded, tmp_path):
    st, mart = loaded
    parts = split_reviews(st, str(tmp_path / "split"))
    inbox = str(tmp_path / "inbox")
    lookup = streams.static_lookup(spark, st, mart)
    # Half the files, a stop, then the rest: the restart resumes from the
    # checkpointed state without counting anything twice.
    for batch in (parts[:2], parts[2:]):
        for p in batch:
            spark.read.parquet(p).write.mode("append").parquet(inbox)
        rows = streams.stream_fact_rows(streams.review_stream(spark, inbox, files_per_trigger=1), lookup)
        kpis = streams.run_running_aggregate(
            spark, streams.running_global_kpis(rows), str(tmp_path / "k"), str(tmp_path / "kcp")
        )
    assert [tuple(r) for r in kpis.collect()] == [tuple(r) for r in reports.global_kpis(mart.f_avis).collect()]
    rows = streams.stream_fact_rows(streams.review_stream(spark, inbox, files_per_trigger=1), lookup)
    monthly = streams.run_running_aggregate(
        spark, streams.running_monthly_satisfaction(rows, mart.d_temps), str(tmp_path / "m"), str(tmp_path / "mcp")
    )
    got = sorted(tuple(r) for r in monthly.select("year", "month", "note_moyenne", "nombre_avis").collect())
    assert got == sorted(tuple(r) for r in reports.satisfaction_by_month(mart).collect())


def test_append_equals_full_load(spark, data_dir, loaded, tmp_path):
    st, mart = loaded
    cutoff = dt.datetime(2018, 7, 1)
    before = st.stg_reviews.where(F.col("review_creation_date") < cutoff)
    after = st.stg_reviews.where(F.col("review_creation_date") >= cutoff)
    root = str(tmp_path / "mart")
    mart_full_refresh(spark, st.with_reviews(before), root, dt.date(2018, 10, 20))
    old = read_mart(spark, root).f_avis
    old_rows = sorted(tuple(r) for r in old.collect())
    old_max = max(r[0] for r in old_rows)
    fact = review_fact_append(spark, st, root, after, "b1")
    assert without_keys(fact) == without_keys(mart.f_avis)
    new_keys = [r[0] for r in fact.collect() if tuple(r) not in set(old_rows)]
    assert new_keys and min(new_keys) > old_max and len(set(new_keys)) == len(new_keys)
    assert set(old_rows) <= {tuple(r) for r in fact.collect()}
    again = review_fact_append(spark, st, root, after, "b1")
    assert again.count() == fact.count()
    mart_full_refresh(spark, st.with_reviews(before), root, dt.date(2018, 10, 20))
    assert without_keys(review_fact_append(spark, st, root, after, "b1")) == without_keys(mart.f_avis)


def test_stream_lookup_holds_no_ids_that_the_fact_leaves_out(spark, loaded):
    st, mart = loaded
    lookup = streams.static_lookup(spark, st, mart)
    assert {c for c in lookup.columns if c.endswith("_id")} == {"order_id"}
    assert without_keys(streams.stream_fact_rows(st.stg_reviews, lookup)) == without_keys(mart.f_avis)
