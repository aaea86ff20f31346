"""Customer history: close, open, apply, replay, as-of and integrity checks."""

import datetime as dt

import pytest

from review_mart.operators import scd2
from review_mart.operators.dimensions import dim_customer
from review_mart.plans import history
from review_mart.schemas import D_CLIENT, STAGING_SCHEMAS
from tests.conftest import staging_frame
from tests.fixtures import CUSTOMERS, LOAD_DATE

FEB = dt.date(2024, 2, 1)


@pytest.fixture()
def dim(spark):
    return dim_customer(staging_frame(spark, "stg_customers", CUSTOMERS), LOAD_DATE)


def changes(spark, rows):
    """Change rows (customer_id, unique_id, city, state) cleaned like a batch."""
    df = spark.createDataFrame(
        [(cid, uid, None, city, state, FEB) for cid, uid, city, state in rows], STAGING_SCHEMAS["stg_customer_updates"]
    )
    return scd2.clean_changes(df)


def by_key(df):
    return [tuple(r) for r in df.orderBy("client_key").collect()]


def test_close_by_unique_id_closes_every_current_row(spark, dim):
    keys = spark.createDataFrame([("u1",)], "customer_unique_id string")
    closed = scd2.scd2_close(dim, keys, "customer_unique_id", FEB)
    rows = {r["customer_id"]: r for r in closed.collect()}
    assert not rows["c1"]["is_current"] and rows["c1"]["date_fin"] == FEB
    assert not rows["c2"]["is_current"] and rows["c2"]["date_fin"] == FEB
    assert rows["c3"]["is_current"] and rows["c3"]["date_fin"] is None
    twice = scd2.scd2_close(closed, keys, "customer_unique_id", dt.date(2024, 3, 1))
    assert sorted(by_key(twice)) == sorted(by_key(closed))


def test_open_from_staging_reopens_one_version_per_person(spark, dim):
    batch = changes(spark, [("c1", "u1", "Rio", "SP")])
    closed = scd2.scd2_close(dim, batch, "customer_unique_id", FEB)
    stg = staging_frame(spark, "stg_customers", CUSTOMERS)
    opened = scd2.scd2_open_from_staging(closed, stg, batch, FEB)
    current_u1 = opened.where("customer_unique_id = 'u1' and is_current").collect()
    assert [(r["customer_id"], r["customer_city"], r["client_key"], r["date_debut"]) for r in current_u1] == [
        ("c1", "rio", 5, FEB)
    ]
    assert opened.where("customer_id = 'c2' and is_current").count() == 0


def test_open_from_history_copies_newest_closed_version(spark, dim):
    batch = changes(spark, [("c3", "u3", "Rio de Janeiro", "RJ")])
    closed = scd2.scd2_close(dim, batch, "customer_id", FEB)
    opened = scd2.scd2_open_from_history(closed, batch, FEB)
    rows = by_key(opened.where("customer_id = 'c3'"))
    assert [(r[0], r[3], r[4], r[5], r[6], r[7]) for r in rows] == [
        (3, "niterói", "RJ", LOAD_DATE, FEB, False),
        (5, "rio de janeiro", "RJ", FEB, None, True),
    ]
    nothing = scd2.scd2_open_from_history(dim, batch, FEB)
    assert nothing.count() == dim.count()


def test_classify_and_apply(spark, dim):
    batch = changes(
        spark,
        [
            ("c3", "u3", "Rio", "RJ"),  # moved
            ("c1", "u1", " SAO PAULO", "SP"),  # same city, other case and spaces
            ("c9", "u9", "Recife", "PE"),  # unknown id
            ("c2", "u1", "Campinas", "SP"),  # two different records: conflict
            ("c2", "u1", "Santos", "SP"),
        ],
    )
    kinds = dict(tuple(r) for r in scd2.scd2_change_classify(dim, batch).collect())
    assert kinds == {"c1": "unchanged", "c2": "conflict", "c3": "changed", "c9": "new"}
    new_dim, conflicts = scd2.scd2_apply(dim, batch, FEB)
    assert conflicts.select("customer_id").distinct().collect()[0][0] == "c2"
    rows = by_key(new_dim)
    assert [r[0] for r in rows] == [1, 2, 3, 4, 5, 6]
    assert [(r[2], r[3], r[7]) for r in rows[4:]] == [("c3", "rio", True), ("c9", "recife", True)]
    old_c3 = [r for r in rows if r[2] == "c3" and not r[7]][0]
    assert old_c3[6] == FEB
    again, _ = scd2.scd2_apply(new_dim, batch, FEB)
    assert sorted(by_key(again)) == sorted(rows)


def test_same_day_change_keeps_zero_length_version(spark, dim):
    batch = changes(spark, [("c3", "u3", "Rio", "RJ")])
    new_dim, _ = scd2.scd2_apply(dim, batch, LOAD_DATE)
    old = new_dim.where("customer_id = 'c3' and not is_current").first()
    assert old["date_debut"] == old["date_fin"] == LOAD_DATE
    assert scd2.scd2_as_of(new_dim, LOAD_DATE).where("customer_id = 'c3'").first()["customer_city"] == "rio"


def test_batch_before_open_version_fails_without_writing(spark, dim, tmp_path):
    batch = changes(spark, [("c3", "u3", "Rio", "RJ")])
    with pytest.raises(scd2.HistoryError):
        history.apply_batch(spark, str(tmp_path), dim, batch, dt.date(2023, 12, 1))
    assert history.applied(spark, str(tmp_path)) == []


def test_history_lists_versions_by_key(spark, dim):
    batch = changes(spark, [("c3", "u3", "Rio", "RJ")])
    new_dim, _ = scd2.scd2_apply(dim, batch, FEB)
    keys = spark.createDataFrame([("c3",)], "customer_id string")
    assert [r["client_key"] for r in scd2.scd2_history(new_dim, keys).collect()] == [3, 5]


def test_replay_resumes_and_matches_step_by_step(spark, dim, tmp_path):
    feed = spark.createDataFrame(
        [
            ("c3", "u3", None, "Rio", "RJ", dt.date(2024, 2, 1)),
            ("c3", "u3", None, "Santos", "SP", dt.date(2024, 3, 1)),
            ("c9", "u9", None, "Recife", "PE", dt.date(2024, 3, 1)),
        ],
        STAGING_SCHEMAS["stg_customer_updates"],
    )
    root = str(tmp_path / "replay")
    full = by_key(history.replay(spark, root, dim, feed))
    assert [b for b, _ in history.applied(spark, root)] == [dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
    again = by_key(history.replay(spark, root, dim, feed))
    assert again == full
    step = dim
    for day in (dt.date(2024, 2, 1), dt.date(2024, 3, 1)):
        step, _ = scd2.scd2_apply(step, scd2.change_batch(feed, day), day)
    assert by_key(step) == full
    c3 = [(r[3], r[5], r[6], r[7]) for r in full if r[2] == "c3"]
    assert c3 == [
        ("niterói", LOAD_DATE, dt.date(2024, 2, 1), False),
        ("rio", dt.date(2024, 2, 1), dt.date(2024, 3, 1), False),
        ("santos", dt.date(2024, 3, 1), None, True),
    ]
    valid = scd2.scd2_as_of(step, dt.date(2024, 2, 15)).where("customer_id = 'c3'").collect()
    assert [r["customer_city"] for r in valid] == ["rio"]
    checks = dict(tuple(r) for r in scd2.scd2_integrity_check(step).collect())
    assert checks == {
        "several_current": 0,
        "no_current": 0,
        "flag_mismatch": 0,
        "end_before_start": 0,
        "overlapping_versions": 0,
    }


def test_integrity_check_reports_damage(spark):
    d = dt.date
    rows = [
        (1, "u1", "a", "x", "S", d(2024, 1, 1), None, True),
        (2, "u1", "a", "y", "S", d(2024, 1, 1), None, True),  # second current row, overlapping
        (3, "u2", "b", "x", "S", d(2024, 1, 1), d(2024, 2, 1), False),  # no current row for b
        (4, "u3", "c", "x", "S", d(2024, 1, 1), None, False),  # flag without end
        (5, "u3", "c", "x", "S", d(2024, 3, 1), d(2024, 2, 1), True),  # reversed, flag with end
        (6, "u4", "e", "x", "S", d(2024, 1, 1), d(2024, 1, 1), False),  # zero-length: overlaps nothing
        (7, "u4", "e", "x", "S", d(2024, 1, 1), None, True),
    ]
    checks = dict(tuple(r) for r in scd2.scd2_integrity_check(spark.createDataFrame(rows, D_CLIENT)).collect())
    assert checks == {
        "several_current": 1,
        "no_current": 1,
        "flag_mismatch": 2,
        "end_before_start": 1,
        "overlapping_versions": 1,
    }


def test_demo_change_moves_one_customer(spark, dim, tmp_path):
    out = by_key(history.demo_change(spark, str(tmp_path), dim, FEB, "rio de janeiro"))
    assert len(out) == 2
    assert out[0][7] is False and out[1][7] is True
    assert out[1][3] == "rio de janeiro" and out[1][0] == 5


def test_overlap_sweep_matches_pairwise_check(spark):
    """The sweep finds exactly the customers a direct pairwise comparison finds."""
    import itertools
    import random

    rng = random.Random(7)
    d0 = dt.date(2024, 1, 1)
    rows = []
    key = 0
    for c in range(60):
        for _ in range(rng.randint(1, 5)):
            key += 1
            start = d0 + dt.timedelta(days=rng.randint(0, 30))
            end = None if rng.random() < 0.3 else start + dt.timedelta(days=rng.randint(0, 10))
            rows.append((key, "u", f"c{c}", "x", "S", start, end, end is None))
    found = {r[0] for r in scd2.overlapping_customers(spark.createDataFrame(rows, D_CLIENT)).collect()}

    def overlaps(a, b):
        far = dt.date.max
        if a[6] is not None and a[6] <= a[5] or b[6] is not None and b[6] <= b[5]:
            return False
        return a[5] < (b[6] or far) and b[5] < (a[6] or far)

    expected = {
        c
        for c, group in itertools.groupby(sorted(rows, key=lambda r: r[2]), key=lambda r: r[2])
        if any(overlaps(a, b) for a, b in itertools.combinations(list(group), 2))
    }
    assert found == expected
    assert expected


def test_history_change_publishes_new_snapshot_without_touching_the_fact(spark, tmp_path):
    from review_mart.operators import quality
    from review_mart.operators.reports import satisfaction_by_region
    from review_mart.plans.refresh import mart_full_refresh
    from review_mart.sources.mart_store import read_mart
    from tests.conftest import build_staging
    from tests.fixtures import golden_tables

    root = str(tmp_path / "mart")
    mart_full_refresh(spark, build_staging(spark, golden_tables()), root, LOAD_DATE)
    before = read_mart(spark, root)
    fact_before = sorted(map(tuple, before.f_avis.collect()))
    regions_before = sorted(map(tuple, satisfaction_by_region(before).collect()))
    history.apply_batch_to_mart(spark, root, changes(spark, [("c3", "u3", "Rio", "SP")]), FEB)
    after = read_mart(spark, root)
    assert after.d_client.count() == 5
    assert sorted(map(tuple, after.f_avis.collect())) == fact_before
    assert all(n == 0 for _, n in quality.foreign_key_check(after).collect())
    # Facts keep the version they were loaded with, so the region report does not move.
    assert sorted(map(tuple, satisfaction_by_region(after).collect())) == regions_before


def test_all_batches_at_once_equal_one_by_one(spark, dim):
    # Made-up change feed: moves back and forth, a no-op before a real move,
    # a conflict then a move, an unknown id that later moves.
    d1, d2, d3, d4 = dt.date(2024, 2, 1), dt.date(2024, 3, 1), dt.date(2024, 4, 1), dt.date(2024, 5, 1)
    feed = spark.createDataFrame(
        [
            ("c3", "u3", None, "Rio", "RJ", d1),
            ("c3", "u3", None, "Niterói", "RJ", d2),
            ("c3", "u3", None, " niterói ", "RJ", d3),
            ("c1", "u1", None, "Sao Paulo", "SP", d1),
            ("c1", "u1", None, "Santos", "SP", d2),
            ("c4", "u4", None, "Belém", "PA", d1),
            ("c4", "u4", None, "Manaus", "AM", d1),
            ("c4", "u4", None, "Belém", "PA", d3),
            ("c9", "u9", None, "Recife", "PE", d2),
            ("c9", "u9", None, "Recife", "PE", d3),
            ("c9", "u9", None, "Olinda", "PE", d4),
            ("c9", "u9", None, "Olinda", "PE", d4),
        ],
        STAGING_SCHEMAS["stg_customer_updates"],
    )
    dates = [d1, d2, d3, d4]
    together, conflicts = scd2.scd2_apply_batches(dim, feed, dates)
    step = dim
    for day in dates:
        step, _ = scd2.scd2_apply(step, scd2.change_batch(feed, day), day)
    assert by_key(together) == by_key(step)
    assert {(r["customer_id"], r["batch_date"]) for r in conflicts.collect()} == {("c4", d1)}
    c3 = [(r[3], r[6], r[7]) for r in by_key(together) if r[2] == "c3"]
    assert c3 == [("niterói", d1, False), ("rio", d2, False), ("niterói", None, True)]
