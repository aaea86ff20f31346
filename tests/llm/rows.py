"""Small tables for the tests, with odd rows among plain ones. All texts are made up."""

import random

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns named like those that operators add or use inside.
CLASHING = ("size", "score", "key", "row", "line", "code", "n", "spans", "at", "copies", "target", "draw", "of", "n_words", "fingerprint", "root", "doc", "n_bytes")


def sentence(random_: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{random_.randrange(vocabulary)}" for _ in range(words))


def odd_texts(seed: int = 1) -> list[str | None]:
    """Null, empty, blank, one-word, repeated, accented and long texts."""
    r = random.Random(seed)
    long = sentence(r, 30_000, 5_000)
    plain = [sentence(r, r.randrange(5, 60)) for _ in range(30)]
    return [None, "", " \t\n", "one", "é ü x  日本語", "A\x0bB\x0cC\rD", "x " * 500, long, long + " more", *plain, *plain[:5], "tail " + plain[0] + " end"]


def documents(spark, texts, sources=("a", None, "b", "c")):
    rows = [(i, t, "en", sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def cluttered(df):
    """The same rows with extra columns whose names clash with inner ones."""
    from pyspark.sql import functions as F

    return df.withColumns({c: F.lit("extra") for c in CLASHING if c not in df.columns})
