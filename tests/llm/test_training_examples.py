"""Training examples, packed sequences and search against plain Python versions of the same rules."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from review_mart.llm import lexical_search
from review_mart.llm.fill_in_middle import fill_in_middle, restored
from review_mart.llm.jobs import middle_examples, packed_documents
from review_mart.llm.lexical_search import search
from review_mart.llm.packing import Encoder, pack_documents
from review_mart.llm.token_counts import default_vocabulary

from .rows import cluttered, documents, odd_texts

LINES = ["a\nb\n\n c", "\n", "\n\n\nx", "no break", "x<P>y\nz", "<\nS>\n<\n", "5 % of $1 \\ {2}\n" * 3, "é🙂\n日本\n", "line\n" * 20_000, "\r\n\r\n", "last\n"]


def test_fill_in_middle_equals_plain_cuts(spark, tmp_path):
    texts = odd_texts() + LINES
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in middle_examples(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(t or "" for t in texts):
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{i}".encode()).hexdigest()
        h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        form = "plain" if not text or re.search("<[PSM]>", text) else "spm" if h[3] % 100 < 50 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        sizes = (None, None) if form == "plain" else (len(prefix), len(middle))
        r = found[i]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (len(units), form, *sizes), i
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_fill_in_middle_of_words_with_own_markers(spark):
    docs = cluttered(documents(spark, ["one two  three $$", None, "a b c d"] * 20))
    markers = ("$1|", r"\S", "(M")
    made = fill_in_middle(docs, unit=r"\s*+\S++|\s++", share=50, markers=markers)
    rows = made.select("*", restored("output", "form", markers).alias("text")).join(docs.select("doc_id", F.col("text").alias("before")), "doc_id").collect()
    assert len(rows) == 60 and all(r.text == (r.before or "") for r in rows)
    assert {r.form for r in rows} == {"plain", "psm", "spm"} and {r.n for r in rows} == {0, 4}


def test_packed_pieces_make_up_all_documents(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = odd_texts() + ["a <|endoftext|> b", "short"] * 40
    docs = documents(spark, texts).repartition(5)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = packed_documents(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(default_vocabulary())
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in enumerate(texts)}
    reached = Counter()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == reached[r.doc_id] and r.length > 0 and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        reached[r.doc_id] += r.length
    assert reached == {i: len(x) for i, x in ids.items()}
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    total, short = sum(reached.values()), sorted(n for n in filled.values() if n != 1024)
    assert len(filled) - len(short) == total // 1024 and short == [1 << k for k in range(10) if total % 1024 >> k & 1]


def test_padding_spares_documents_a_cut(spark):
    draw = np.random.default_rng(3)
    docs = cluttered(documents(spark, ["word " * int(n) for n in draw.integers(10, 700, 3_000)]).coalesce(1))
    cut, short = [], []
    for padding in (0, 12):
        rows = pack_documents(docs, padding=padding).select("doc_id", "length", "sequence_id").collect()
        cut.append(sum(n > 1 for n in Counter(r.doc_id for r in rows).values()))
        filled = Counter()
        for r in rows:
            filled[r.sequence_id] += r.length
        short.append(sum(n < 1012 for n in filled.values()))
    assert cut[1] < cut[0] / 2 and max(short) <= 10


def test_encoder_falls_back_on_texts_that_the_fast_library_refuses():
    encoder = Encoder(default_vocabulary())
    assert encoder.fast is not None and len(encoder.encode("\n" * 1_000_000)) == 500_000


def ranking(texts, items, k):
    terms = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    used = [Counter(t) for t in terms]
    documents_, total, holding = sum(map(bool, terms)), sum(map(len, terms)), Counter(w for u in used for w in u)
    for item, text in items:
        wanted = set(re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
        scores = []
        for i, u in enumerate(used):
            m = 10 + 90 * len(terms[i]) * documents_ // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * documents_ + 2) / (2 * holding[w] + 1))) * (10**9 * u[w] // (1000 * u[w] + 8 * m)) for w in wanted if u[w])
            scores.append((-score, i))
        for rank, (score, i) in enumerate(sorted(s for s in scores if s[0])[:k], 1):
            yield item, rank, i, -score


@pytest.mark.parametrize("tile", [10_000, 3])
def test_search_equals_plain_scores(spark, monkeypatch, tile):
    """Also with tiles of three: workers take the sizes from the pickled module's names, so the scorer runs here."""
    texts = [*odd_texts(), "W1 w1! w2", "w1,w1\x7fw2", "Éa éa", "x_y"]
    items = [(1, "w1 w2 w3 nothing"), (2, texts[12]), (3, None), (4, "..."), (5, "éa W1 Éa x"), (6, texts[7]), (6, "unheard")]
    expected = sorted(ranking(texts, items, 10))
    if tile > 3:
        found = search(cluttered(documents(spark, texts)).repartition(4), cluttered(spark.createDataFrame(items, "item_id long, text string")))
        assert sorted(tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()) == expected
        return
    import pyarrow as pa

    for name in ("ITEMS", "WIDTH"):
        monkeypatch.setattr(lexical_search, name, tile)
    held = lexical_search._items(pa.table({"item_id": pa.array([i for i, _ in items]), "text": pa.array([t for _, t in items])}))
    holding, n, total = lexical_search._statistics(documents(spark, texts), held.code)
    scorer, best = lexical_search.Scorer(held, lexical_search.term_weights(holding, n), n, total, 90), lexical_search.Best(len(items), 10)
    for at in range(0, len(texts), tile):
        column = pa.array(texts[at : at + tile], pa.string())
        for first, scores in scorer.tiles(*scorer.impacts(lexical_search.words_of(column, lower=True, kinds=lexical_search.TERMS)), len(column)):
            best.add(first, scores, pa.array(range(at, at + len(column))))
    rows = best.table.to_pylist()
    assert sorted((items[r["item"]][0], r["score"], r["doc_id"]) for r in rows) == sorted((i, score, doc) for i, _, doc, score in expected)


def test_no_rows_give_no_rows(spark):
    none = documents(spark, [])
    items = spark.createDataFrame([(1, "x")], "item_id long, text string")
    assert not fill_in_middle(none).collect() and not pack_documents(none).collect() and not search(none, items).collect()
    assert not search(documents(spark, ["x"]), items.limit(0)).collect()
