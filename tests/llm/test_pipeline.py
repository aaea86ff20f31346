"""The whole corpus pipeline against the plain version of each stage, one after the other."""

import random

import pytest

import corpus_pipeline

from .rows import documents, odd_texts, sentence
from .test_documents import fingerprint, words
from .test_learned_filters import aligned, labels


def write(folder, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")


def expected(texts, items):
    """doc_id -> words left, without labels: copies, repeated passages and leaked items go."""
    prints = [fingerprint(t, 4) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    first, left = {}, {}
    kept = {i: words(texts[i]) for i in sorted(set(root))}
    for i, w in kept.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    for i, w in kept.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        left[i] = [x for k, x in enumerate(w) if k not in gone]
    return {i: w for i, w in left.items() if all(aligned(item.split(), w) < len(item.split()) / 2 for item in items)}


def test_pipeline_equals_its_stages(spark, tmp_path):
    r = random.Random(12)
    items = [sentence(r, 20, 3_000) for _ in range(5)]
    plain = [t for t in odd_texts() if len(t or "") < 10_000]
    passage = sentence(r, 60, 3_000)
    texts = plain + [f"{sentence(r, 30)} {x} {sentence(r, 30)}" for x in [*items, passage, passage, passage]] + [sentence(r, 80) for _ in range(30)]
    docs = documents(spark, texts)
    write(tmp_path, documents=docs, labels=labels(spark, []), benchmark=spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    clean, found = expected(texts, items), mixed.collect()
    assert mixed.columns[: len(docs.columns)] == docs.columns and len(clean) < len(texts) - 10
    assert {row.doc_id for row in found} <= clean.keys() and all(words(row.text) == clean[row.doc_id] for row in found)
    taken, all_ = sum(len(words(row.text)) for row in found), sum(map(len, clean.values()))
    assert taken == pytest.approx(all_, rel=0.3)
    assert all(row.n_chars == len(row.text or "") or row.text is None for row in found)


def test_pipeline_of_empty_tables(spark, tmp_path):
    items = spark.createDataFrame([], "item_id long, text string")
    write(tmp_path, documents=documents(spark, []).drop("n_chars"), labels=labels(spark, []), benchmark=items)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
