"""Choosing documents that resemble good text, by importance resampling.

Two generative models give every text a probability as a bag of hashed n-grams: one
counts the n-grams of documents labelled good, the other those of all documents.
The log-ratio of the two is a document's importance weight.  Adding Gumbel noise and
keeping the k largest sums draws k documents without replacement in proportion
to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from review_mart.llm.labels import with_labels
from review_mart.llm.stored import stored
from review_mart.llm.words import inside, runs_of, sliced, words_of

BUCKETS = 1 << 16


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every word, punctuation run and pair of them."""
    words = words_of(column, pieces=True)
    pairs, row = inside(words, 2), words.row
    codes = np.concatenate([words.code, runs_of(words.code, 2)[pairs]])
    return (codes % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([row, row[pairs]])


def _gram_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts. A task sends one row per bucket, whatever it reads."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in sliced(batches, "text"):
            total += np.bincount(_grams(batch.column("text"))[0], minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    counts = np.zeros(BUCKETS)
    found = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts[found.bucket.to_numpy(np.int64)] = found.n
    return counts


def _log_share(counts: np.ndarray) -> np.ndarray:
    return np.log((counts + 1) / (counts.sum() + len(counts)))


def _weights(docs: DataFrame, log_ratio: np.ndarray) -> DataFrame:
    """Replace ``text`` by ``log_weight``, the log-ratio summed over its n-grams; other columns pass."""
    schema = StructType([f for f in docs.schema if f.name != "text"]).add("log_weight", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            bucket, row = _grams(batch.column("text"))
            weight = np.bincount(row, log_ratio[bucket], batch.num_rows)
            rest = batch.drop_columns("text")
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(weight)], [*rest.schema.names, "log_weight"])

    return docs.mapInArrow(run, schema)


def gumbel(seed: int) -> Column:
    """Gumbel noise drawn from the document's id, so that reruns agree."""
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def select_quality(docs: DataFrame, labels: DataFrame, recall: float = 0.995, sample: int = 50_000, seed: int = 5) -> DataFrame:
    """The documents drawn for their quality, with ``log_weight`` and ``score`` (weight plus noise) added.

    The model of good text is fitted on at most ``sample`` labelled documents, that of
    raw text on all documents.  The number drawn follows from ``recall``: it is the
    number of documents that score at least as high as that share of good documents
    which the fit has not seen.  A null or empty text has weight 0.  Repeated rows share
    one fate.  Columns of ``docs`` named like the two added ones are replaced.  Without a
    document labelled good nothing can be told apart, and all are kept.
    """
    columns = [c for c in docs.columns if c not in ("log_weight", "score")]
    good = stored(with_labels(docs, labels, "quality", sample).where("label = 1").select("doc_id", "text"), "good-text")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    log_ratio = _log_share(_gram_counts(good.where(~unseen))) - _log_share(_gram_counts(docs))
    score = F.col("log_weight") + gumbel(seed)
    least = _weights(good.where(unseen), log_ratio).select(F.percentile(score, F.lit(1 - recall))).first()[0]
    rows = _weights(docs.select(F.struct(*columns).alias("doc"), "doc_id", "text"), log_ratio).withColumn("score", score)
    return rows.where(F.col("score") >= (float("-inf") if least is None else least)).select("doc.*", "log_weight", "score")
