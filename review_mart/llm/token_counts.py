"""Token counts of a byte-level BPE vocabulary, mostly without merging.

The tokenizer first cuts a text into pieces and then merges bytes inside each
piece.  Every vocabulary string is encoded once, ahead of the data: those that
come out as a single token are proved whole.  A piece among them counts one; only
the other pieces are merged, by the tokenizer itself, and a worker remembers
their counts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_mart.llm.words import sliced

#: How byte-level BPE cuts a text into pieces. White space is spelled out, as libraries differ on it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
#: Byte-level vocabularies write each byte as one printable character: 33-126, 161-172 and 174-255 as themselves, the others from 256 on.
_PLAIN = {*range(33, 127), *range(161, 173), *range(174, 256)}
_AS_CHARACTER = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PLAIN)}
#: Counts of merged pieces that a worker remembers before it starts afresh.
REMEMBERED = 500_000
#: Longer pieces are merged anew each time, so that a few cannot fill the memory.
LONG_PIECE = 200


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class PieceCounter:
    """Counts the tokens of texts for one vocabulary file."""

    def __init__(self, path: str) -> None:
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special}
        self.cut_special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.find = regex.compile(PIECES).findall
        strings = [self.tokenizer.decode([i], skip_special_tokens=False) for i in range(self.tokenizer.get_vocab_size())]
        strings = [s for s in strings if s and "\ufffd" not in s and s not in self.special]
        self.whole = {s for s, e in zip(strings, self.tokenizer.encode_batch(strings, add_special_tokens=False), strict=True) if len(e.ids) == 1}
        self.merged: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        counts, rest = [], []
        for text in texts:
            special, parts = 0, [text]
            if self.cut_special and self.cut_special.search(text):
                parts = self.cut_special.split(text)
                special = len(parts) - 1
            pieces = [p for part in parts for p in self.find(part)]
            left = [p for p in pieces if p not in self.whole]
            counts.append(special + len(pieces) - len(left))
            rest.append(left)
        if len(self.merged) > REMEMBERED:
            self.merged.clear()
        new = list({p for left in rest for p in left if p not in self.merged})
        merge = self.tokenizer.model.tokenize
        sizes = {p: len(merge(p.encode().decode("latin-1").translate(_AS_CHARACTER))) for p in new}
        self.merged.update((p, n) for p, n in sizes.items() if len(p) <= LONG_PIECE)
        return [n + sum(sizes[p] if p in sizes else self.merged[p] for p in left) for n, left in zip(counts, rest, strict=True)]


@lru_cache(maxsize=2)
def _counter(path: str) -> PieceCounter:
    return PieceCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str | None = None, limit: int = 1024) -> DataFrame:
    """Tokens of every document: doc_id, n_bytes, n_tokens, over_limit.

    Counts equal the tokenizer's own without added begin or end tokens; a special
    token's string inside a text counts as that token.  A null text is empty and has
    no tokens.  Repeated rows each give a row; other columns are ignored.
    ``vocabulary`` is a path that every worker can open.
    """
    path = vocabulary or default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for batch in sliced(batches, "text"):
            counts = counter.count([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sized.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
