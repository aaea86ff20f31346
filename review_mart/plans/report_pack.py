"""Run every satisfaction report and load check on one mart snapshot.

The fact is joined once to the dimension attributes the reports use and that
narrow, denormalized copy is written to the shared checkpoint folder; each
report then aggregates it without further joins.  Reports are submitted
together, and each result is written to its own folder (a rerun overwrites
it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from review_mart.operators import quality, reports
from review_mart.plans.concurrent import run_concurrently
from review_mart.session import release_scratch, scratch_path
from review_mart.sources.mart_store import Mart, read_mart

REPORTS = {
    "mart_row_counts": lambda m: quality.mart_row_counts(m),
    "fact_summary": lambda m: quality.fact_summary(m.f_avis),
    "score_histogram": lambda m: quality.score_histogram(m.f_avis),
    "global_kpis": lambda m: reports.global_kpis(m.f_avis),
    "score_distribution": lambda m: reports.score_distribution(m.f_avis),
    "satisfaction_by_month": reports.satisfaction_by_month,
    "time_drilldown": reports.time_drilldown,
    "satisfaction_by_category": reports.satisfaction_by_category,
    "category_rollup": reports.category_rollup,
    "satisfaction_by_region": reports.satisfaction_by_region,
    "satisfaction_by_delivery": reports.satisfaction_by_delivery,
    "dice": reports.dice,
    "lowest_rated_sellers": reports.lowest_rated_sellers,
    "satisfaction_by_comment": reports.satisfaction_by_comment,
}

MEASURES = (
    "review_id",
    "review_score",
    "is_positive_review",
    "is_negative_review",
    "has_comment",
    "comment_length",
    "delivery_delay_days",
)
WIDE_ATTRIBUTES = dict(
    time=("year", "quarter", "month"),
    client=("customer_state",),
    produit=("product_category_name_english",),
    vendeur=reports.SELLER,
)


def denormalized(spark: SparkSession, mart: Mart, scratch: list[str]) -> Mart:
    """The mart with a fact that already carries the report attributes (its folder goes to ``scratch``)."""
    wide = reports.with_dimensions(
        mart,
        fact_columns=MEASURES,
        **WIDE_ATTRIBUTES,
    )
    path = scratch_path(spark, "wide-fact")
    wide.write.mode("overwrite").parquet(path)
    scratch.append(path)
    return mart.replace(f_avis=spark.read.schema(wide.schema).parquet(path))


def run_report_pack(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write every report of the pack under ``out``; one row per report with its row count."""
    mart = read_mart(spark, root)
    scratch: list[str] = []
    wide = denormalized(spark, mart, scratch)
    counts_source = {"mart_row_counts": mart}

    def job(name, build):
        def run():
            df = build(counts_source.get(name, wide))
            target = f"{out.rstrip('/')}/{name}"
            df.write.mode("overwrite").parquet(target)
            return spark.read.schema(df.schema).parquet(target).count()

        return run

    counts = run_concurrently({name: job(name, build) for name, build in REPORTS.items()})
    release_scratch(spark, scratch)
    return spark.createDataFrame(sorted(counts.items()), "report_name string, nb_lignes bigint")
