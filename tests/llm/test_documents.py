"""Operators on documents against plain Python versions of the same rules."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from review_mart.llm.jobs import document_copies, passage_copies
from review_mart.llm.language_model import LogBilinear, score_texts
from review_mart.llm.mixing import mix_sources, mixing_report
from review_mart.llm.near_duplicates import drop_near_duplicates, near_duplicates
from review_mart.llm.repeated_passages import _passages, _shared_anchors, remove_repeated_passages
from review_mart.llm.token_counts import count_tokens, default_vocabulary

from .rows import cluttered, documents, odd_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def water_filled(sizes, weights, most):
    """Targets by repeated clamping and resharing."""
    total, free, target = sum(sizes), set(range(len(sizes))), [0.0] * len(sizes)
    while free:
        share = (total - sum(target[i] for i in range(len(sizes)) if i not in free)) / sum(weights[i] for i in free)
        over = {i for i in free if share * weights[i] > most * sizes[i]}
        if not over:
            for i in free:
                target[i] = share * weights[i]
            break
        for i in over:
            target[i] = float(most * sizes[i])
        free -= over
    return target


def test_mix_meets_targets(spark):
    texts = odd_texts() * 4 + ["tiny"]
    docs = documents(spark, texts, sources=["a"] * 11 + ["b", None, "c"])
    rows = mixing_report(cluttered(docs)).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    size = defaultdict(int)
    for i, t in enumerate(texts):
        size[source[i]] += len(words(t))
    names = sorted(size, key=lambda s: (s is None, s or ""))
    target = dict(zip(names, water_filled([size[s] for s in names], [1, 2, 3, 1], 3), strict=True))
    taken = Counter()
    for r in rows:
        assert r["size"] == len(words(texts[r.doc_id])) and r.taken <= 3 * r["size"]
        assert r.source_size == size[source[r.doc_id]] and r.target == pytest.approx(target[source[r.doc_id]])
        taken[source[r.doc_id]] += r.taken
    longest = {s: max(len(words(t)) for i, t in enumerate(texts) if source[i] == s) for s in names}
    assert len(rows) == len(texts) and all(abs(taken[s] - target[s]) <= longest[s] for s in names)
    assert sorted(rows) == sorted(mixing_report(docs.repartition(7)).collect())
    mixed = mix_sources(docs).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in mixed} == {r.doc_id: r.copies for r in rows if r.copies}


def test_repeated_windows_are_cut(spark):
    texts = odd_texts()
    texts += [" ".join(texts[7].split()[100:140]), "new words then " + " ".join(texts[7].split()[500:513]), " ".join(texts[7].split()[600:612])]
    first = {}
    for i, t in enumerate(texts):
        w = words(t)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    found = {r.doc_id: r for r in remove_repeated_passages(cluttered(documents(spark, texts))).collect()}
    for i, t in enumerate(texts):
        w = words(t)
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(gone)), i
        assert words(found[i].text) == [x for k, x in enumerate(w) if k not in gone]
    assert found[0].text is None


def test_no_shard_holds_all_surroundings_of_a_phrase(spark):
    draw = np.random.default_rng(4)
    phrase = "all rights to this text are reserved by its owner"
    texts = [" ".join([*(f"w{x}" for x in draw.integers(0, 900, 20)), phrase, *(f"w{x}" for x in draw.integers(0, 900, 20))]) for _ in range(80)]
    texts += ["start " + t for t in texts[:30]] + [" ".join(texts[:40])]
    docs = documents(spark, texts).select("doc_id", "text")
    shared, crowded = _shared_anchors(docs, 13, 20)
    sizes = _passages(docs, 13, shared & ~crowded).groupBy("anchor").count()
    assert crowded.any() and sizes.agg(F.max("count")).first()[0] <= 20
    first = {}
    for i, t in enumerate(texts):
        for k in range(len(words(t)) - 12):
            first.setdefault(tuple(words(t)[k : k + 13]), i)
    found = {r.doc_id: r.n_removed for r in remove_repeated_passages(docs, most=20).collect()}
    for i, t in enumerate(texts):
        w = words(t)
        assert found[i] == len({k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)})


def test_digest_of_kept_words(spark, tmp_path):
    texts = ["a  b\tc", None, "\x0b x\r\ny "]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for r in passage_copies(spark, str(tmp_path)).collect():
        assert r.kept_sha256 == hashlib.sha256(" ".join(words(texts[r.doc_id])).encode()).hexdigest()


def fingerprint(text, n):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(w[k : k + n]) for k in range(max(1, len(w) - n + 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_close_fingerprints_are_one_group(spark, tmp_path):
    texts = odd_texts() + [t.replace("w1 ", "w2 ", 1) for t in odd_texts() if t and len(t) > 300]
    prints = [fingerprint(t, 4) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        new = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
        if new == root:
            break
        root = new
    docs = documents(spark, texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in document_copies(spark, str(tmp_path)).collect()}
    assert found == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, root, strict=True))}
    kept = drop_near_duplicates(cluttered(docs).unionByName(cluttered(docs)), shingle=4, distance=4)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))


def test_links_are_found_at_every_distance(spark):
    """Random fingerprints and neighbours at 1 to 6 flipped bits: exactly those within reach are linked."""
    from review_mart.llm.components import connected_components
    from review_mart.llm.near_duplicates import link_fingerprints

    random = np.random.default_rng(5)
    base = [int(x) for x in random.integers(0, 1 << 63, 150)]
    near = [b ^ sum(1 << int(k) for k in random.choice(63, i % 6 + 1, replace=False)) for i, b in enumerate(base)]
    frame = spark.createDataFrame([(x,) for x in base + near], "fingerprint long")
    roots = {r.node: r.root for r in connected_components(link_fingerprints(frame, 4)).collect()}
    for i, (a, b) in enumerate(zip(base, near, strict=True)):
        assert (roots.get(a, a) == roots.get(b, b)) == (i % 6 + 1 <= 4)


def test_large_groups_are_split_without_losing_links(spark):
    """Fingerprints of one template, few bits apart, against all pairs."""
    from review_mart.llm.components import connected_components
    from review_mart.llm.near_duplicates import link_fingerprints

    random = np.random.default_rng(6)
    varied = [1 << int(k) for k in random.choice(63, 24, replace=False)]
    template = int(random.integers(0, 1 << 63))
    prints = sorted({template ^ sum(b for b, on in zip(varied, row, strict=True) if on) for row in random.random((1_500, 24)) < 0.5})
    values = np.array(prints, np.uint64)
    root = np.arange(len(values))
    while True:
        least = np.array([root[np.bitwise_count(values ^ v) <= 4].min() for v in values])
        if (least == root).all():
            break
        root = least
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        frame = spark.createDataFrame([(x,) for x in prints], "fingerprint long")
        found = {r.node: r.root for r in connected_components(link_fingerprints(frame, 4, crowd=100)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert 10 < len(set(root.tolist())) < len(prints)
    assert [found.get(x, x) for x in prints] == [prints[r] for r in root]


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_vocabulary())
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    texts = odd_texts() + ["it's  we'll\n\n x", "a\x85b  c ", "\x1c \x1f", "🙂🙂 é", *(f"a {s}b {s}{s}" for s in special), "é" * 5_000, "\x00 y"]
    found = {r.doc_id: r for r in count_tokens(cluttered(documents(spark, texts))).collect()}
    for i, t in enumerate(texts):
        n = len(tokenizer.encode(t or "", add_special_tokens=False).ids)
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((t or "").encode()), n, n > 1024), t


def test_base_score_and_counts(spark):
    texts = odd_texts()
    fold = [crc32(str(i).encode()) % 10 for i in range(len(texts))]
    tokens = [[w.lower() for w in words(t)] + [None] for t in texts]
    counts = Counter(w for f, t in zip(fold, tokens, strict=True) if f for w in t)
    n, v = sum(counts.values()), len(counts)
    for r in score_texts(cluttered(documents(spark, texts))).collect():
        mine = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold[r.doc_id] == 0, len(mine), sum(counts[w] > 0 for w in mine), n)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in mine))
        assert np.isfinite(r.score) and r.score < 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_model_beats_word_counts_on_unseen_texts(spark, data_dir, folder):
    docs = spark.read.parquet(os.path.join(data_dir, folder, "documents.parquet"))
    held = score_texts(docs).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]


def test_model_probabilities_sum_to_one():
    draw = np.random.default_rng(2)
    model = LogBilinear.untrained(draw.integers(1, 50, 300) ** 2, size=4)
    squares, times = (np.zeros(len(model.vectors), np.float32) for _ in range(2))
    for _ in range(20):
        model.learn(draw.integers(0, 300, (3, 500)), squares, times, draw)
    for before, last in draw.integers(0, 300, (8, 2)):
        after = model.log10_probabilities(np.stack([np.full(300, before), np.full(300, last), np.arange(300)]))
        assert np.allclose((10**after).sum(), 1)


def test_context_tells_words_with_one_ending_apart(spark):
    texts = ["left makings", "right takings"] * 1_000 + ["left takings", "right makings"]
    score = {r.doc_id: r.score for r in score_texts(documents(spark, texts)).collect()}
    assert min(score[0], score[1]) > max(score[2_000], score[2_001]) + 0.5


@pytest.mark.parametrize("operator", [mixing_report, mix_sources, remove_repeated_passages, count_tokens, score_texts, lambda d: near_duplicates(d, 4, 4)])
def test_no_documents_give_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []
