"""Typed access to the staging extracts.

Every staging table is read with its declared schema: columns are selected by
name in declared order and cast to the declared type, so a reordered or
widened extract still yields the same typed table, and a missing column fails
loudly.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from review_mart.schemas import STAGING_SCHEMAS, SUPPLEMENT_SCHEMAS


def conform(df: DataFrame, schema: StructType, table: str = "input") -> DataFrame:
    """Select the declared columns by name, in order, cast to their types."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table}: missing declared column(s) {missing}")
    return df.select(
        *[
            (F.col(f.name) if df.schema[f.name].dataType == f.dataType else F.col(f.name).cast(f.dataType)).alias(
                f.name
            )
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of files), typed."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return conform(df, (STAGING_SCHEMAS | SUPPLEMENT_SCHEMAS)[name], name)


@dataclass(frozen=True)
class Staging:
    """The seven staging tables a mart load reads."""

    stg_customers: DataFrame
    stg_products: DataFrame
    stg_category_translation: DataFrame
    stg_sellers: DataFrame
    stg_orders: DataFrame
    stg_order_items: DataFrame
    stg_reviews: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_reviews(self, reviews: DataFrame) -> "Staging":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values["stg_reviews"] = reviews
        return Staging(**values)


def read_staging(spark: SparkSession, folder: str) -> Staging:
    """Read the seven load tables from ``folder``."""
    return Staging(**{f.name: read_table(spark, folder, f.name) for f in fields(Staging)})


def read_customer_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stg_customer_updates")
