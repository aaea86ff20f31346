"""Customer changes and reviews loaded month by month."""

import datetime as dt

import pytest

from review_mart.operators import scd2
from review_mart.operators.fact import for_reviews
from review_mart.plans import monthly
from review_mart.sources.mart_store import read_mart
from tests.conftest import build_staging
from tests.fixtures import _review, golden_tables

LOAD, FEB, MAR, APR = (dt.date(2024, m, 1) for m in (1, 2, 3, 4))
UPDATES = "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string, batch_date date"
CHANGES = [("c1", "u1", None, "Lyon ", "SP", FEB), ("c1", "u1", None, "Nice", "SP", MAR), ("c3", "u3", None, "a", "RJ", MAR), ("c3", "u3", None, "b", "RJ", MAR)]
REVIEWS = [
    _review("new3", "o1", 3, None, "2024-03-09 00:00:00"),
    _review("old", "o1", 1, None, "2024-01-31 23:59:59"),
    _review("new2", "o1", 2, None, "2024-02-01 00:00:00"),
    _review("other", "o3", 2, None, "2025-02-01 00:00:00"),
]


@pytest.fixture()
def inputs(spark):
    return build_staging(spark, golden_tables(stg_reviews=REVIEWS)), spark.createDataFrame(CHANGES, UPDATES)


def rows(df):
    return sorted({(str(r.date_chargement), r.review_id, r.customer_city) for r in df.collect()})


EXPECTED = [("2024-01-01", "old", "sao paulo"), ("2024-02-01", "new2", "lyon"), ("2024-03-01", "new3", "nice"), ("2024-03-01", "other", "niterói")]


def test_reviews_keep_the_customer_of_their_month(spark, inputs, work):
    st, updates = inputs
    loaded = monthly.monthly_mart_load(spark, st, updates, work, LOAD)
    assert rows(loaded) == EXPECTED and loaded.count() == 10
    fact = sorted(map(tuple, read_mart(spark, work).f_avis.collect()), key=repr)
    assert monthly.monthly_mart_load(spark, st, updates, work, LOAD).count() == 10
    assert sorted(map(tuple, read_mart(spark, work).f_avis.collect()), key=repr) == fact
    late = updates.unionByName(spark.createDataFrame([("c1", "u1", None, "x", "SP", dt.date(2024, 2, 15))], UPDATES))
    with pytest.raises(scd2.HistoryError):
        monthly.monthly_mart_load(spark, st, late, work, LOAD)


@pytest.mark.parametrize("step", ["write_changed_customers", "write_fact_batch", "publish"])
def test_stopped_month_is_loaded_again(spark, inputs, work, monkeypatch, step):
    """A run that stops after any step of its second month shows readers the first one only, and a rerun completes it."""
    st, updates = inputs
    place = monthly.mart_store if step == "publish" else monthly
    done, calls = getattr(place, step), []

    def stopping(*args, **kwargs):
        calls.append(args)
        if step == "publish" and "monthly_load" in args and "2024-03-01" in args[-1]:
            raise InterruptedError
        result = done(*args, **kwargs)
        if step != "publish" and len(calls) == 2:
            raise InterruptedError
        return result

    monkeypatch.setattr(place, step, stopping)
    with pytest.raises(InterruptedError):
        monthly.monthly_mart_load(spark, st, updates, work, LOAD)
    mart = read_mart(spark, work)
    assert {r.review_id for r in mart.f_avis.collect()} == {"old", "new2"} and mart.d_client.where("customer_city = 'nice'").isEmpty()
    monkeypatch.undo()
    assert rows(monthly.monthly_mart_load(spark, st, updates, work, LOAD)) == EXPECTED
    assert read_mart(spark, work).f_avis.count() == 10


def test_no_change_batches_load_all_reviews_at_once(spark, inputs, work):
    st, updates = inputs
    loaded = monthly.monthly_mart_load(spark, st, updates.limit(0), work, LOAD)
    assert {r.date_chargement for r in loaded.collect()} == {LOAD} and loaded.count() == 10


def test_a_batch_meets_only_the_customers_of_its_orders(spark, inputs, work):
    st, _ = inputs
    monthly.mart_full_refresh(spark, st, work, LOAD)
    few, mart = for_reviews(st, read_mart(spark, work), st.stg_reviews.where("review_id = 'other'"), [])
    for table in (few.stg_orders, few.stg_customers, mart.d_client):
        assert [r.customer_id for r in table.collect()] == ["c3"]
