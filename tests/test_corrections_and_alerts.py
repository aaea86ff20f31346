"""Late orders, overdue reviews and nearby sellers against direct computation."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from review_mart.operators import nearby_sellers
from review_mart.operators.cause_reports import zip_places
from review_mart.operators.fact import fact_key_lookup
from review_mart.operators.nearby_sellers import nearest_better_sellers
from review_mart.plans import jobs, order_corrections
from review_mart.plans.refresh import mart_full_refresh
from review_mart.schemas import MART_SCHEMAS
from review_mart.sources.mart_store import listed, read_mart, write_table
from review_mart.sources.staging import read_table
from review_mart.streaming import overdue
from review_mart.streaming.reviews import review_stream
from tests.conftest import staging_frame


def contents(mart):
    """Dates, orders and fact rows with the records that their keys stand for."""
    fact = mart.f_avis.join(mart.d_commande, "commande_key").join(mart.d_temps, "time_key").drop("avis_key", "commande_key", "time_key", mart.d_commande.order_id)
    return [sorted(map(tuple, df.collect()), key=repr) for df in (mart.d_temps.drop("time_key"), mart.d_commande.drop("commande_key"), fact)]


def test_corrected_mart_equals_a_full_load(spark, data_dir, tmp_path):
    st = jobs.staging(spark, str(data_dir / "odd"))
    roots = [str(tmp_path / name) for name in ("corrected", "full")]
    mart_full_refresh(spark, order_corrections.orders_known_at(st, "2018-07-01"), roots[0], jobs.LOAD_DATE)
    before = {r.avis_key: (r.order_id, r.commande_key) for r in read_mart(spark, roots[0]).f_avis.collect()}
    fact = order_corrections.correct_orders(spark, roots[0], st)
    mart_full_refresh(spark, st, roots[1], jobs.LOAD_DATE)
    assert contents(read_mart(spark, roots[0])) == contents(read_mart(spark, roots[1]))
    after = {r.avis_key: (r.order_id, r.commande_key) for r in fact.collect()}
    kept = before.keys() & after.keys()
    assert len(kept) > len(before) / 2 and all(before[k] == after[k] for k in kept)
    state = listed(spark, roots[0])
    order_corrections.correct_orders(spark, roots[0], st)
    assert listed(spark, roots[0]) == state


def expected_alerts(orders, reviews, days=14):
    delivered, reviewed = defaultdict(set), defaultdict(set)
    for order, customer, date in orders:
        if date:
            delivered[order, customer].add(date)
    for order, date in reviews:
        reviewed[order].add(date)
    now, alerts = max((d for _, d in reviews), default=dt.date.min), set()
    for (order, customer), dates in delivered.items():
        end = min(dates) + dt.timedelta(days)
        if end < now and not any(d <= end for d in reviewed[order]):
            alerts.add((order, customer, min(dates), min(reviewed[order], default=None)))
    return alerts


def test_alerts_follow_both_streams_in_any_order(spark, tmp_path):
    """Made-up orders and reviews arrive in random order; after every restart the alerts equal those of all rows so far."""
    r = random.Random(2)

    def day(a, b):
        return dt.date(2020, 1, 1) + dt.timedelta(r.randrange(a, b))

    def at(date):
        return date and dt.datetime.combine(date, dt.time(13))

    orders = [(f"o{r.randrange(60)}", f"c{r.randrange(2)}", r.choice([None, day(0, 120), day(0, 120)])) for _ in range(120)]
    reviews = [(f"o{r.randrange(80)}", day(0, 150)) for _ in range(60)]
    r.shuffle(reviews)
    inbox, out = {t: str(tmp_path / t) for t in ("stg_orders", "stg_reviews")}, str(tmp_path / "out")
    seen = 0
    for part in range(3):
        now = (orders[part * 40 : part * 40 + 40], reviews[part * 20 : part * 20 + 20])
        staging_frame(spark, "stg_orders", [(o, c, "delivered", None, None, None, at(d)) for o, c, d in now[0]]).repartition(2).write.mode("append").parquet(inbox["stg_orders"])
        staging_frame(spark, "stg_reviews", [("r", o, 3, None, None, at(d)) for o, d in now[1]]).repartition(2).write.mode("append").parquet(inbox["stg_reviews"])
        streams = [review_stream(spark, inbox[t], files_per_trigger=1, table=t) for t in inbox]
        alerts = overdue.follow_overdue_reviews(spark, *streams, out, str(tmp_path / "checkpoint"))
        assert {tuple(a) for a in alerts.collect()} == expected_alerts(orders[: part * 40 + 40], reviews[: part * 20 + 20])
        entries = spark.read.parquet(f"{out}/alerts").count()
        assert entries > seen
        seen = entries
    log = spark.read.parquet(f"{out}/alerts")
    assert log.where("not ouverte").count() and log.select("epoch").distinct().count() > 3
    assert log.groupBy("order_id", "customer_id", "epoch").count().where("count > 1").isEmpty()


def test_nearest_sellers_equal_a_search_of_all(spark, data_dir):
    folder = str(data_dir / "odd")
    st, mart, places = jobs.staging(spark, folder), jobs.stored_mart(spark, folder), read_table(spark, folder, "stg_geolocation")
    found = nearest_better_sellers(st, mart, places, min_reviews=4).collect()
    where = {r[0]: (r[1], r[2]) for r in zip_places(places, "x").collect() if r[1] is not None}
    extra = ("customer_zip_code_prefix", "seller_zip_code_prefix")
    category = mart.d_produit.select("produit_key", F.col("product_category_name_english").alias("category"))
    area, seller, reviews, offers, sites = defaultdict(list), defaultdict(list), defaultdict(set), defaultdict(set), defaultdict(set)
    for r in fact_key_lookup(st, mart, extra=extra).join(category, "produit_key").collect():
        area[r.customer_zip_code_prefix, r.category].append(r.review_score)
        seller[r.seller_id].append(r.review_score)
        reviews[r.seller_id].add(r.review_id)
        offers[r.category].add(r.seller_id)
        sites[r.seller_id].add(r.seller_zip_code_prefix)

    def mean(scores):
        known = [s for s in scores if s is not None]
        return (200 * sum(known) + len(known)) // (2 * len(known)) / 100 if known else None

    def km(a, b):
        (p, q), (s, t) = (map(math.radians, x) for x in (a, b))
        return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((s - p) / 2) ** 2 + math.cos(p) * math.cos(s) * math.sin((t - q) / 2) ** 2)))

    expected = {}
    notes = {s: mean(x) for s, x in seller.items() if len(reviews[s]) >= 4}
    for (prefix, kind), scores in area.items():
        note = mean(scores)
        if prefix in where and note is not None:
            better = [(min(km(where[prefix], where[z]) for z in sites[s] if z in where), s) for s in offers[kind] if (notes.get(s) or 0) > note and any(z in where for z in sites[s])]
            expected |= {(prefix, kind, n): (d, s, notes[s], note) for n, (d, s) in enumerate(sorted(better)[:3], 1)}
    assert len(expected) > 100 and {tuple(r[:3]) for r in found} == expected.keys()
    for r in found:
        d, s, note, here = expected[tuple(r[:3])]
        assert (r.note_vendeur, r.note_zone) == (note, here) and r.distance_km == pytest.approx(d, abs=1e-6) and r.seller_id == s


def test_areas_copied_to_their_cubes_are_never_broadcast(spark, data_dir, monkeypatch):
    folder = str(data_dir / "odd")
    st, mart, places = jobs.staging(spark, folder), jobs.stored_mart(spark, folder), read_table(spark, folder, "stg_geolocation")
    plans, kept = defaultdict(list), nearby_sellers._kept

    def noted(df, label):
        plans[label].append(df._jdf.queryExecution().executedPlan().toString())
        return kept(df, label)

    monkeypatch.setattr(nearby_sellers, "_kept", noted)
    nearest_better_sellers(st, mart, places, min_reviews=4)
    assert plans["near-sellers"] and not any("Broadcast" in plan for plan in plans["near-sellers"] + plans["areas"][1:])


def test_mart_tables_are_stored_packed(spark, tmp_path):
    write_table(spark.createDataFrame([(1, dt.date(2018, 1, 1), 2018, 1, 1, 1, 1)], MART_SCHEMAS["d_temps"]), str(tmp_path), "d_temps")
    assert list(tmp_path.glob("d_temps/*.zstd.parquet"))
