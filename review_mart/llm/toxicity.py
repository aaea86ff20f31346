"""Toxicity scores from a weighted lexicon.

Texts are folded first: look-alike letters and digits that stand for letters become
plain ones.  An Aho-Corasick automaton finds every lexicon word of a folded text in
one pass.  The weights found, less those inside exception phrases, are set against
the text's length and turned into a probability.  Words and exception phrases are both
learned from labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_mart.llm.labels import with_labels

#: Digits and signs that stand for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Cyrillic and Greek letters, by code point, that look like Latin ones.
LOOK_ALIKES = {
    0x430: "a", 0x435: "e", 0x43E: "o", 0x440: "p", 0x441: "c", 0x443: "y", 0x445: "x", 0x455: "s", 0x456: "i", 0x458: "j",
    0x3B1: "a", 0x3B9: "i", 0x3BA: "k", 0x3BD: "v", 0x3BF: "o", 0x3C1: "p", 0x3C5: "u", 0x3C7: "x",
}
#: Characters without width, which hide a word from a plain search.
INVISIBLE = (0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)
#: Standard errors between a word's log-odds and its weight, and the least weight of a lexicon word.
CERTAINTY, LEAST_WEIGHT = 1.64, 2.0

_FOLD = str.maketrans(
    {chr(c): " " for c in range(128) if not chr(c).isalnum()}
    | SUBSTITUTES
    | {chr(c): letter for c, letter in LOOK_ALIKES.items()}
    | {chr(c): "" for c in INVISIBLE}
)


def fold(text: str | None) -> str:
    """Lower-cased words with plain letters, each between single blanks.

    Up to two dollar signs stand for letters, longer runs for nothing.
    """
    words = re.sub(r"\${3,}", " ", text or "").lower().translate(_FOLD).split()
    return f" {' '.join(words)} " if words else " "


@dataclass
class Lexicon:
    """Word weights, exception phrases and the two numbers of the logistic curve."""

    weights: dict[str, float]
    exceptions: Sequence[str]
    slope: float = 0.0
    base: float = 0.0

    def matcher(self):
        from ahocorasick import Automaton

        found = Automaton()
        for word, weight in self.weights.items():
            found.add_word(f" {word} ", (len(word) + 2, weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(phrase) + 2, 0.0))
        found.make_automaton()
        return found if len(found) else None

    def evidence(self, texts: Sequence[str | None]) -> np.ndarray:
        """Weight found in each text, divided by the logarithm of its length."""
        matcher, out = self.matcher(), np.zeros(len(texts))
        for k, text in enumerate(texts):
            folded = fold(text)
            hits = [(end - size + 1, end, weight) for end, (size, weight) in matcher.iter(folded)] if matcher else []
            if hits:
                excused = [(a, b) for a, b, weight in hits if not weight]
                total = sum(w for a, b, w in hits if w and not any(x <= a and b <= y for x, y in excused))
                out[k] = total / np.log(folded.count(" ") - 1 + np.e)
        return out

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.base + self.slope * self.evidence(texts))))


def _first_uses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every word of a document once, with the word before its first use."""
    for batch in batches:
        toxic, clean = Counter(), Counter()
        for text, label in zip(batch.text, batch.label, strict=True):
            words = fold(text).split()
            first = dict(zip(reversed(words), reversed(["", *words][: len(words)]), strict=True))
            (toxic if label else clean).update(first.items())
        uses = list(toxic.keys() | clean.keys())
        yield pd.DataFrame({"word": [w for w, _ in uses], "before": [b for _, b in uses], "toxic": [toxic[u] for u in uses], "clean": [clean[u] for u in uses]})


def _exceptions(labelled: DataFrame, lexicon: Lexicon, least: int) -> list[str]:
    """Phrases of a lexicon word and a neighbour that clean documents use and toxic ones don't.

    The word on the other side must differ between ``least`` uses, so copies of one text
    don't make an exception.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = set()
            for text, label in zip(batch.text, batch.label, strict=True):
                words = ["", *fold(text).split(), ""]
                for k, word in enumerate(words):
                    if word in lexicon.weights:
                        found |= {(f"{words[k - 1]} {word}", words[k + 1], label), (f"{word} {words[k + 1]}", words[k - 1], label)}
            yield pd.DataFrame(found, columns=["phrase", "beside", "label"])

    uses = labelled.select("text", "label").mapInPandas(run, "phrase string, beside string, label int").where("phrase = trim(phrase)")
    counts = uses.groupBy("phrase").agg(F.max("label").alias("toxic"), F.count_distinct("beside").alias("uses"))
    return [r.phrase for r in counts.where((F.col("toxic") == 0) & (F.col("uses") >= least)).orderBy("phrase").collect()]


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and base by Newton's method, held back slightly so that separable data converge."""
    rows, at = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-rows @ at))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(2), rows.T @ (y - p) - 1e-2 * at)
        at = at + np.clip(step, -2, 2)
    return float(at[0]), float(at[1])


def learn_lexicon(labelled: DataFrame, words: int = 5_000, least: int = 3) -> Lexicon:
    """Learn from (doc_id, text, label) rows the words that mark toxic documents.

    A word's weight is the lower bound of its log-odds between toxic and clean documents,
    so that chance finds in a small sample weigh nothing.  Copies of one text would
    make all its words look toxic; therefore documents in which a word first follows the
    same word count once.  The ``words`` heaviest ones are kept.  Labelled texts without a
    word teach nothing but the share of toxic ones.
    """
    labelled = labelled.cache()
    try:
        totals = labelled.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
        toxic, clean = totals[0], totals[1] - totals[0]
        if not toxic:
            return Lexicon({}, (), 0.0, -10.0)
        uses = labelled.mapInPandas(_first_uses, "word string, before string, toxic long, clean long").groupBy("word", "before")
        uses = uses.agg((F.sum("toxic") > 0).cast("int").alias("toxic"), (F.sum("clean") > 0).cast("int").alias("clean"))
        counts = uses.groupBy("word").agg((F.sum("toxic") + 0.5).alias("toxic"), (F.sum("clean") + 0.5).alias("clean"))
        odds = F.log(F.col("toxic") / (toxic + 1)) - F.log(F.col("clean") / (clean + 1))
        bound = odds - CERTAINTY * F.sqrt(1 / F.col("toxic") + 1 / F.col("clean"))
        marked = counts.where(F.col("toxic") > least).withColumn("weight", bound).where(F.col("weight") > LEAST_WEIGHT)
        chosen = marked.orderBy(F.desc("weight"), "word").limit(words).collect()
        lexicon = Lexicon({r.word: r.weight for r in chosen}, ())
        lexicon.exceptions = _exceptions(labelled, lexicon, least)

        def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame({"x": lexicon.evidence(batch.text), "label": batch.label})

        seen = labelled.select("text", "label").mapInPandas(measured, "x double, label int").toPandas()
        lexicon.slope, lexicon.base = _logistic(seen.x.to_numpy(), seen.label.to_numpy(float))
        return lexicon
    finally:
        labelled.unpersist()


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, sample: int = 50_000, folds: int = 3) -> DataFrame:
    """Score every document: doc_id, held_out, score, predicted.

    Labels are learned from at most ``sample`` documents outside the held-out fold (a
    hash of doc_id decides).  A text is the only input of its score.  A null text counts
    as empty and gets the score of a text without lexicon words; so does every text
    when no toxic label is given.  Repeated rows each give a row.
    """
    fold_of = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))
    lexicon = learn_lexicon(with_labels(docs.where(fold_of != 1), labels.where(fold_of != 1), "toxic", sample))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id, "held_out": batch.held_out, "score": lexicon.scores(batch.text)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text", (fold_of == 1).alias("held_out")).mapInPandas(run, f"doc_id {kind}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
