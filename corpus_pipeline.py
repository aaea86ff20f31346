"""Turns raw documents into a training mix, one stage after the other.

Every stage works on all that the one before it kept and is written before the next
one starts, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from review_mart.llm.decontamination import drop_leaks
from review_mart.llm.jobs import table
from review_mart.llm.mixing import mix_sources
from review_mart.llm.near_duplicates import drop_near_duplicates
from review_mart.llm.quality import select_quality
from review_mart.llm.repeated_passages import remove_repeated_passages
from review_mart.llm.stored import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that resemble text labelled good."""
    return select_quality(docs, table(spark, folder, "labels")).select(docs.columns)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return drop_near_duplicates(docs, shingle=4, distance=4)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; ``n_chars``, where there is one, follows the text."""
    cut = remove_repeated_passages(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def keep_unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that contain no item of the benchmark."""
    return drop_leaks(docs, table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and sample documents until every source has its share."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_copies),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", keep_unleaked),
    ("source mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
