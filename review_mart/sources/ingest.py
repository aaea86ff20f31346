"""Load raw extracts into typed staging tables, quarantining rows that do not fit.

An extract is delimited text with a header (quoted fields may hold the
separator and line breaks) or Parquet.  Every declared column must be
present.  Values are kept exactly as read; a row goes to quarantine, with its
table and reason, when its first column is NULL or a value cannot be read as
the declared type.  Every row is written once.  The counts are taken on the way, and an
extract is read a second time only if some of its rows don't fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from review_mart.schemas import STAGING_SCHEMAS

COUNTS = "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint"
NULL_MARK = "\u0000"


def read_extract(spark: SparkSession, path: str, schema: StructType, fmt: str, table: str) -> DataFrame:
    """Raw rows of one extract, with every declared column present."""
    if fmt == "csv":
        # No schema on read: every field arrives as text under its header
        # name, so reordered or extra columns are harmless and the typed cast
        # below decides what fits.  An unquoted empty field is NULL and a
        # quoted one ("") is the empty string: the parser hands back
        # ``nullValue`` only for the former, so it is set to a character that
        # cannot occur in the text.
        raw = (
            spark.read.option("header", True)
            .option("nullValue", NULL_MARK)
            .option("emptyValue", "")
            .option("multiLine", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
        header = raw.columns
    elif fmt == "parquet":
        raw = spark.read.parquet(path)
        header = raw.columns
    else:
        raise ValueError(f"unknown extract format {fmt!r}")
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise ValueError(f"{table}: extract lacks declared column(s) {missing}")
    return raw


def tag_rows(raw: DataFrame, schema: StructType) -> DataFrame:
    """Typed columns plus ``_reason`` (NULL for a row that loads)."""
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema.fields}
    first = schema.fields[0].name
    bad_type = [
        F.when(F.col(f.name).isNotNull() & typed[f.name].isNull(), F.lit(f"unreadable {f.name}"))
        for f in schema.fields
    ]
    # A cast to a whole number cuts decimals off, which would load another value.
    bad_type += [
        F.when(F.col(f.name).try_cast("double") != typed[f.name].cast("double"), F.lit(f"fractional {f.name}"))
        for f in schema.fields
        if isinstance(f.dataType, IntegralType)
    ]
    reason = F.when(F.col(first).isNull(), F.lit(f"NULL {first}")).otherwise(F.coalesce(*bad_type))
    return raw.select(
        *[typed[f.name].alias(f.name) for f in schema.fields],
        reason.alias("_reason"),
        F.when(reason.isNotNull(), F.to_json(F.struct(*[F.col(f.name).cast("string") for f in schema.fields]))).alias(
            "_raw"
        ),
    )


def ingest_table(spark: SparkSession, path: str, table: str, out: str, fmt: str) -> DataFrame:
    """Write one typed staging table and its quarantine; returns the per-table counts row."""
    schema = STAGING_SCHEMAS[table]
    tagged = tag_rows(read_extract(spark, path, schema, fmt, table), schema)
    counts = Observation()
    seen = tagged.observe(counts, F.count(F.lit(1)).alias("rows"), F.count("_reason").alias("bad"))
    seen.where("_reason is null").select(*schema.names).write.mode("overwrite").parquet(f"{out.rstrip('/')}/{table}")
    rows, bad = counts.get["rows"], counts.get["bad"]
    quarantine = tagged.where("_reason is not null") if bad else spark.createDataFrame([], tagged.schema)
    quarantine.select(F.lit(table).alias("table_name"), F.col("_reason").alias("reason"), F.col("_raw").alias("raw_row")).write.mode(
        "overwrite"
    ).parquet(f"{out.rstrip('/')}/_quarantine/{table}")
    return spark.createDataFrame([(table, rows, rows - bad, bad)], COUNTS)


def ingest_folder(spark: SparkSession, folder: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Ingest ``<folder>/<table>.<ext>`` for the seven load tables and the change feed.

    The tables are independent, so their jobs are submitted together.
    """
    from review_mart.plans.concurrent import run_concurrently

    ext = "parquet" if fmt == "parquet" else "csv"
    counts = run_concurrently(
        {
            table: (lambda t=table: ingest_table(spark, f"{folder.rstrip('/')}/{t}.{ext}", t, out, fmt).collect()[0])
            for table in STAGING_SCHEMAS
        }
    )
    rows = [tuple(counts[t]) for t in STAGING_SCHEMAS]
    return spark.createDataFrame(rows, COUNTS)
