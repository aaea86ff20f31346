"""One function per job, each taking the session and the folder with the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from review_mart.llm.decontamination import find_leaks
from review_mart.llm.fill_in_middle import fill_in_middle, restored
from review_mart.llm.language_model import score_texts
from review_mart.llm.lexical_search import search
from review_mart.llm.mixing import mixing_report
from review_mart.llm.near_duplicates import near_duplicates
from review_mart.llm.neighbours import nearest_neighbours
from review_mart.llm.packing import pack_documents
from review_mart.llm.quality import select_quality
from review_mart.llm.repeated_passages import remove_repeated_passages
from review_mart.llm.token_counts import count_tokens
from review_mart.llm.toxicity import score_toxicity
from review_mart.llm.url_rules import judge_urls

#: Host, path and verdict of the site rules.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document when sources weigh 1, 2 and 3 in turn."""
    return mixing_report(table(spark, folder, "documents"))


def filter_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, folder, "pages"), rules)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024."""
    return count_tokens(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic."""
    return score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def quality_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn because they resemble good text, without their texts."""
    drawn = select_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return drawn.select("doc_id", "log_weight", "score")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word shingles, four differing bits."""
    found = near_duplicates(table(spark, folder, "documents"), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def passage_copies(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones, as a digest of its words."""
    left = remove_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, edited copies included."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_probability(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to a language model of the corpus."""
    return score_texts(table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example of lines, as digests of the example and of the text rebuilt from it."""
    made = fill_in_middle(table(spark, folder, "documents"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored("output", "form"), 256).alias("restored_sha256")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each part of each document lies in training sequences of 1,024 tokens, with a checksum of its ids."""
    return pack_documents(table(spark, folder, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
