"""Dense surrogate keys without a single-partition window.

A global ``row_number()`` moves every row into one task.  Instead the rows are
(optionally) range-partitioned and sorted on the key order, each row gets its
partition id and its position inside the partition, and that layout is
written once to the shared checkpoint folder so every later read sees exactly
the same partitions even after a lost executor.  A tiny per-partition count
(one row per partition, a proven bound) turns into running offsets, and
``key = start + offset[partition] + position``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from review_mart.session import PACKED, scratch_path

_PID = "_key_partition"
_POS = "_key_position"


def _order_columns(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]


def with_surrogate_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str | Column] | None = None,
    start: int = 1,
    label: str | None = None,
    scratch: list[str] | None = None,
) -> DataFrame:
    """Prepend a dense ``key`` column numbered ``start`` .. ``start + n - 1``.

    With ``order_by`` the numbering follows that order (ascending, NULLs last
    for plain column names); rows equal in every ordered column may take their
    keys in any order.  Without it the order is open and no sort is paid for.
    Keys never depend on how many partitions the data has.  On an append,
    ``start`` is the existing maximum key + 1.  The intermediate folder is
    appended to ``scratch`` so the caller can release it after its final
    write.
    """
    spark = df.sparkSession
    staged = df
    if order_by:
        cols = _order_columns(order_by)
        staged = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    pid = F.spark_partition_id()
    staged = staged.withColumns(
        {
            _PID: pid,
            _POS: F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33),
        }
    )
    path = scratch_path(spark, label or key)
    staged.write.mode("overwrite").options(**PACKED).parquet(path)
    if scratch is not None:
        scratch.append(path)
    fixed = spark.read.schema(staged.schema).parquet(path)

    # One row per partition: small by construction, safe to broadcast.
    counts = fixed.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PID,
        (
            F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, 0))
            - F.col("_n")
        ).alias("_offset"),
    )
    keyed = fixed.join(F.broadcast(offsets), _PID).withColumn(
        key, (F.lit(int(start)).cast("long") + F.col("_offset") + F.col(_POS)).cast("long")
    )
    return keyed.select(key, *[c for c in df.columns if c != key])


def with_running_sum(
    df: DataFrame,
    value: str,
    order_by: Sequence[str | Column],
    out: str,
    label: str = "running-sum",
    scratch: list[str] | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to and including this one in ``order_by`` order.

    The same layout trick as the keys: rows are range-partitioned and sorted,
    the layout is written once, each partition's total becomes an offset
    (one row per partition), and a window confined to one partition adds the
    running sum inside it.  No group of rows is ever gathered into one task;
    rows equal in every ordered column take an arbitrary but fixed order.
    """
    spark = df.sparkSession
    cols = _order_columns(order_by)
    pid = F.spark_partition_id()
    staged = (
        df.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .withColumns({_PID: pid, _POS: F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)})
    )
    path = scratch_path(spark, label)
    staged.write.mode("overwrite").options(**PACKED).parquet(path)
    if scratch is not None:
        scratch.append(path)
    fixed = spark.read.schema(staged.schema).parquet(path)
    totals = fixed.groupBy(_PID).agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        _PID,
        F.coalesce(
            F.sum("_total").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    inside = Window.partitionBy(_PID).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
    return (
        fixed.join(F.broadcast(offsets), _PID)
        .withColumn(out, F.col("_offset") + F.sum(value).over(inside))
        .drop("_offset", _PID)
        .withColumnRenamed(_POS, "_position")
    )
