"""Reports that join the fact to staging columns, on rows worked out by hand."""

import datetime as dt
import math

import pytest

from review_mart.operators import cause_reports as causes
from review_mart.plans.refresh import mart_full_refresh
from review_mart.schemas import D_CLIENT, SUPPLEMENT_SCHEMAS
from review_mart.sources.mart_store import read_mart
from tests.conftest import build_staging, ts
from tests.fixtures import CUSTOMERS, ITEMS, LOAD_DATE, ORDERS, REVIEWS, SELLERS, golden_tables

ANSWERS = {"r1": "2018-01-16 12:30:00", "r2": "2018-01-20 18:00:00", "r3": None, "r4": "2018-04-26 00:00:00"}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """The golden tables with zip codes, answer times, carrier dates and shipping limits."""
    zips = {"c1": "01000", "c2": "02000", "c3": "01000", "c4": "99999"}
    carrier = {"o1": "2018-01-09 00:00:00", "o3": "2018-04-05 10:00:00"}
    messages = {"r1": "Ótimo, ótimo produto!", "r3": "Atrasou muito; ATRASOU", "r4": "muito ruim 100"}
    tables = golden_tables(
        stg_customers=[(c, u, zips[c], *rest) for c, u, _, *rest in CUSTOMERS],
        stg_sellers=[(s, "01000" if s == "s1" else "02000", *rest) for s, _, *rest in SELLERS],
        stg_orders=[(*o[:5], ts(carrier.get(o[0])), *o[6:]) for o in ORDERS],
        stg_order_items=[(*i, ts("2018-04-05 09:59:59")) for i in ITEMS],
        stg_reviews=2 * [(*r[:4], messages.get(r[0], r[4]), r[5], ts(ANSWERS.get(r[0]))) for r in REVIEWS[:4]],
    )
    once = dict(tables, stg_reviews=tables["stg_reviews"][:4])
    root = str(tmp_path_factory.mktemp("cause-mart"))
    mart_full_refresh(spark, build_staging(spark, once), root, LOAD_DATE)
    return build_staging(spark, once), read_mart(spark, root), build_staging(spark, tables).stg_reviews


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_answer_delay(loaded):
    _, mart, reviews = loaded
    assert rows(causes.review_answer_delay(mart, reviews)) == [("Unknown", 24.0, 50.0, 2), ("pc_gamer", 12.5, 0.0, 1), ("toys", 3.25, 0.0, 2)]


def test_payment_types(spark, loaded):
    _, mart, _ = loaded
    paid = [("o1", 1, " Boleto", 1, 30.0), ("o1", 2, "voucher", None, 5.0), ("o1", 3, "boleto ", 3, 10.0), ("o2", 1, None, 2, 8.0), ("o5", 1, "voucher", 1, 99.0)]
    payments = spark.createDataFrame(paid + paid[:1], SUPPLEMENT_SCHEMAS["stg_order_payments"])
    assert rows(causes.satisfaction_by_payment_type(mart, payments)) == [(None, 2.33, 3, 8.0, 2.0), ("boleto", 5.0, 1, 20.0, 2.0), ("voucher", 5.0, 1, 5.0, None)]


def test_distance(spark, loaded):
    st, mart, _ = loaded
    points = [("01000", 0.0, 0.0), ("01000", 0.0, 0.0), ("01000", 2.0, 0.0), ("01000", math.nan, 5.0), ("02000", 1.0, 2.0), ("02000", None, None)]
    places = spark.createDataFrame(points, SUPPLEMENT_SCHEMAS["stg_geolocation"])
    # One degree along a great circle is 111.2 km, so two near the equator are 222 km.
    got = rows(causes.satisfaction_by_distance(st, mart, places))
    assert got == [(0, 2, 5.0, 1, -5.0), (200, 4, 3.0, 4, 0.25)]
    assert rows(causes.satisfaction_by_distance(st, mart, places.limit(0))) == [(None, 6, 3.67, 4, -1.5)]


def test_late_causes(loaded):
    st, mart, _ = loaded
    assert rows(causes.late_delivery_cause_by_seller(st, mart)) == [("s2", causes.SHIPPED_LATE, 2, 1.5, 2)]


def test_complaint_words(loaded):
    _, mart, reviews = loaded
    got = rows(causes.complaint_words_by_category(mart, reviews))
    assert sorted(got) == [("Unknown", "atrasou", 1, 0, 50.0, None), ("Unknown", "muito", 2, 0, 100.0, None), ("Unknown", "ruim", 1, 0, 50.0, None)]


def test_history_changes(spark):
    old, new = dt.date(2018, 1, 1), dt.date(2018, 2, 1)
    versions = [
        (1, "a", "u", "x", "SP", old, new, False), (2, "a", "u", "y", "RJ", new, None, True),
        (3, "b", "u", "x", "SP", old, new, False), (4, "b", "u", "z", "SP", new, None, True),
        (5, "c", "u", "x", None, old, new, False), (6, "c", "u", "x", "SP", old, new, False), (7, "c", "u", "z", None, new, None, True),
        (8, "first", "u", "x", "MG", new, None, True), (9, "closed", "u", "x", "MG", old, new, False),
    ]
    names = ("client_key", "customer_id", "customer_unique_id", "customer_city", "customer_state", "date_debut", "date_fin", "is_current")
    dim = spark.createDataFrame([tuple(dict(zip(names, v))[f] for f in D_CLIENT.names) for v in versions], D_CLIENT)
    assert rows(causes.customer_history_changes_by_state(dim)) == [(new, "RJ", 1, 0, 0), (new, "SP", 0, 2, 1), (new, None, 0, 0, 1)]
