"""Dense surrogate keys: numbering, order and independence from partitioning."""

from pyspark.sql import functions as F

from review_mart.operators.keys import with_surrogate_key


def test_dense_in_order_from_start(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v"), F.lit("x").alias("s")).repartition(13)
    keyed = with_surrogate_key(df, "k", ["v"], start=5)
    rows = sorted((r["k"], r["v"]) for r in keyed.collect())
    assert [k for k, _ in rows] == list(range(5, 1005))
    assert [v for _, v in rows] == sorted(v for _, v in rows)


def test_nulls_sort_last_and_ties_get_distinct_keys(spark):
    df = spark.createDataFrame([(None,), ("b",), ("a",), ("a",), (None,)], "v string")
    keyed = sorted((r["k"], r["v"]) for r in with_surrogate_key(df, "k", ["v"]).collect())
    assert keyed == [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, None)]


def test_same_keys_for_any_partition_count(spark):
    base = spark.range(0, 500).select((F.col("id") % 97).alias("a"), (F.col("id") % 13).alias("b"), "id")
    results = []
    for n in (1, 3, 16):
        keyed = with_surrogate_key(base.repartition(n), "k", ["a", "b", "id"])
        results.append(sorted(tuple(r) for r in keyed.collect()))
    assert results[0] == results[1] == results[2]


def test_binary_string_order(spark):
    df = spark.createDataFrame([("é",), ("z",), ("Z",), ("a",)], "v string")
    keyed = [r["v"] for r in with_surrogate_key(df, "k", ["v"]).orderBy("k").collect()]
    assert keyed == sorted(["é", "z", "Z", "a"], key=lambda s: s.encode("utf-8"))


def test_unordered_keys_are_dense(spark):
    keyed = with_surrogate_key(spark.range(0, 300).repartition(7), "k")
    assert sorted(r["k"] for r in keyed.collect()) == list(range(1, 301))
