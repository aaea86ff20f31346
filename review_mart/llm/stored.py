"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from review_mart.session import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table that is read more than once, and read it back.

    Later steps start from these files, so a lost executor costs no more than
    the tasks it was running.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
