"""Quality, toxicity and benchmark filters, judged on documents that their fit has not seen."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from review_mart.llm.decontamination import align, drop_leaks, find_leaks
from review_mart.llm.quality import select_quality
from review_mart.llm.toxicity import Lexicon, learn_lexicon, score_toxicity

from .rows import cluttered, documents, odd_texts, sentence


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_unlike_texts_are_dropped(spark):
    r = random.Random(3)
    good = [sentence(r, 80) for _ in range(300)]
    junk = [" ".join(f"zz{r.randrange(300)}" for _ in range(80)) for _ in range(300)]
    docs = documents(spark, good + junk + odd_texts()[:5])
    marks = labels(spark, [(i, int(i < 300), 0) for i in range(0, 600, 2)] + [(None, 1, 0), (1, None, None)])
    kept = {row.doc_id for row in select_quality(cluttered(docs), marks).collect()}
    # The cut is set on 38 unseen good documents, so chance may cost a few more than the recall says.
    assert len([i for i in kept if i < 300]) > 270
    assert len([i for i in kept if 300 <= i < 600]) < 10
    assert kept == {row.doc_id for row in select_quality(docs.repartition(5), marks).collect()}


def test_without_good_examples_all_stay(spark):
    docs = documents(spark, odd_texts())
    assert select_quality(docs, labels(spark, [])).count() == docs.count()
    assert select_quality(docs.limit(0), labels(spark, [(1, 1, 0)])).count() == 0


def test_toxic_texts_of_the_held_out_fold(spark, data_dir):
    docs, marks = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = score_toxicity(docs, marks)
    assert scored.count() == docs.count()
    seen = scored.where("held_out").join(marks.where("toxic is not null"), "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()
    share = {row.toxic: row.share for row in seen}
    assert share[1] >= 0.85 and share[0] <= 0.01


def test_folded_words_and_exceptions():
    lexicon = Lexicon({"trash": 5.0, "idiot": 5.0}, ("trash can",), slope=2.0, base=-4.0)
    lexicon.weights["worthless"] = 5.0
    toxic = ["you TRASH", "tr4sh, you", "іdiot", "id​iot!", "a trash can, you trash", "worthle$$", "trash$$$"]
    clean = ["the trash  can", "trashy", "", None, "$$$"]
    assert (lexicon.evidence(toxic) > 0).all() and not lexicon.evidence(clean).any()


def test_exception_phrases_are_learned(spark):
    """Made-up texts in which "scum" marks toxic ones unless a pond stands before it."""
    r = random.Random(4)
    toxic = [f"{sentence(r, 12)} scum {sentence(r, 12)}" for _ in range(90)]
    clean = [f"{sentence(r, 12)} pond scum {sentence(r, 12)}" for _ in range(5)] + [sentence(r, 25) for _ in range(400)]
    copies = ["one big scum here"] * 5
    texts = toxic + clean + copies
    rows = [(i, t, int(i < 90)) for i, t in enumerate(texts)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    assert set(lexicon.weights) == {"scum"} and lexicon.exceptions == ["pond scum"]


def test_labelled_texts_without_words(spark):
    texts = [None, "", " \t", "...", "$$$", *["vile words"] * 3, *odd_texts()]
    marks = labels(spark, [(i, 1, i % 2) for i in range(len(texts))])
    rows = score_toxicity(documents(spark, texts), marks).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)


def test_toxicity_without_labels_or_documents(spark):
    docs = documents(spark, odd_texts())
    assert score_toxicity(cluttered(docs), labels(spark, [])).where("score < 0.5 and predicted = 0").count() == docs.count()
    assert score_toxicity(docs.limit(0), labels(spark, [(0, 0, 1)])).count() == 0


def test_copies_of_items_are_found_when_edited(spark):
    r = random.Random(9)
    items = [sentence(r, 30, 3_000) for _ in range(40)]

    def edited(text):
        w = text.split()
        w[7], w[15] = "changed", "Changed,"
        return " ".join(w[:20] + ["added"] + w[22:]).upper()

    clean = [sentence(r, 200, 3_000) for _ in range(100)]
    leaked = [f"{sentence(r, 90, 3_000)} {edited(t) if i % 2 else t}. {sentence(r, 50, 3_000)}" for i, t in enumerate(items)]
    docs = cluttered(documents(spark, [*clean, *leaked, *odd_texts()[:7]]))
    bench = spark.createDataFrame([*enumerate(items), (99, None), (98, ""), (97, "two words")], "item_id long, text string")
    found = {(row.doc_id, row.item_id): row.score for row in find_leaks(docs, bench).collect()}
    assert set(found) == {(100 + i, i) for i in range(40)}
    assert all(found[100 + i, i] == 1 for i in range(0, 40, 2))
    assert {row.doc_id for row in drop_leaks(docs, bench).collect()} == {*range(100), *range(140, 147)}
    assert find_leaks(docs.limit(0), bench).count() == find_leaks(docs, bench.limit(0)).count() == 0


def aligned(a, b):
    score = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            score[i, j] = max(0, score[i - 1, j - 1] + (1 if x == y else -1), score[i - 1, j] - 1, score[i, j - 1] - 1)
    return score.max()


def test_leaks_equal_aligning_every_pair(spark):
    """Plainly worded items too: the corpus repeats their words, and copies lose their two rarest ones."""
    r = random.Random(6)
    items = [sentence(r, 24, 30 if i % 2 else 3_000) for i in range(20)]
    texts = [sentence(r, 300, 30) for _ in range(30)] + odd_texts()[:7]
    for i, item in enumerate(items):
        w = item.split()
        rarest = sorted(range(24), key=lambda k: (item.count(w[k]), k))[:2]
        for k in [*rarest, *r.sample(range(24), i % 5)]:
            w[k] = "other"
        texts.append(f"{sentence(r, 40, 3_000)} {' '.join(w)} {sentence(r, 40, 3_000)}")
    found = find_leaks(documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    expected = {}
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            score = aligned(item.split(), (text or "").split()) / 24
            if score >= 0.5:
                expected[i, j] = score
    assert len(expected) >= 20 and {(row.doc_id, row.item_id): row.score for row in found.collect()} == expected


@pytest.mark.parametrize("letters", [2, 4, 9])
def test_alignment_equals_the_plain_recurrence(letters):
    draw = np.random.default_rng(letters)
    a, b = (draw.integers(1, letters + 1, (50, n)).astype(np.uint64) for n in (9, 14))
    assert align(a, b).tolist() == [aligned(x, y) for x, y in zip(a, b, strict=True)]
